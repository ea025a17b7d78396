"""Cleansing rules against plain-Python statements of the same rules on random values."""

from __future__ import annotations

import datetime as dt
import random

from strata.functions import int_to_date, repair_price, repair_sales


def _python_date(v):
    if v is None or not (10000000 <= v <= 99999999):
        return None
    try:
        return dt.date(v // 10000, (v // 100) % 100, v % 100)
    except ValueError:
        return None


def test_integer_dates_match_calendar(spark):
    rnd = random.Random(21)
    values = [None, 0, -1, 10000000, 99999999, 20240229, 20230229, 19000229, 20000229, 20231131, 20231301]
    values += [rnd.randint(10000000, 99999999) for _ in range(3000)]
    values += [rnd.randint(19000101, 20501231) for _ in range(3000)]
    values += [rnd.randint(-(2**31), 2**31 - 1) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(int_to_date("v")).collect()]
    assert got == [_python_date(v) for v in values]


def _python_sales(s, q, p, consistent):
    recomputed = None if q is None or p is None else q * abs(p)

    def known(x):
        return x is not None

    missing = s is None or s <= 0
    if consistent:
        off = known(p) and p != 0 and known(s) and known(recomputed) and s != recomputed
    else:
        off = known(p) and known(recomputed) and p != recomputed
    return recomputed if (missing or off) else s


def _python_price(s, q, p):
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            return None
        quotient = abs(s) // abs(q)
        return quotient if (s >= 0) == (q > 0) else -quotient
    return p


def test_repairs_match_the_rules(spark):
    rnd = random.Random(8)
    pick = [None, 0, -3, 1, 2, 5, 10, 99, -10, 7]
    rows = [(rnd.choice(pick), rnd.choice(pick), rnd.choice(pick)) for _ in range(4000)]
    rows += [(rnd.randint(-500, 500), rnd.randint(-5, 5), rnd.randint(-100, 100)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = df.select(
        repair_sales("s", "q", "p", "as_written"),
        repair_sales("s", "q", "p", "consistent"),
        repair_price("s", "q", "p"),
    ).collect()
    for (s, q, p), r in zip(rows, got):
        assert tuple(r) == (_python_sales(s, q, p, False), _python_sales(s, q, p, True), _python_price(s, q, p)), (s, q, p)


def _nulls_first(v):
    return (0, "") if v is None else (1, v)


def _python_customers(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = []
    for group in groups.values():
        best = min(
            group,
            key=lambda r: (
                r[6] is None,
                -(r[6].toordinal()) if r[6] is not None else 0,
                *[_nulls_first(v) for v in r[1:6]],
            ),
        )
        cst_id, key, first, last, marital, gender, created = best

        def code(v, table):
            return table.get((v or "").rstrip(" ").upper(), "Unknown") if v is not None else "Unknown"

        out.append(
            (
                cst_id,
                key,
                None if first is None else first.strip(" "),
                None if last is None else last.strip(" "),
                code(marital, {"M": "Married", "S": "Single"}),
                code(gender, {"F": "Female", "M": "Male"}),
                created,
            )
        )
    return out


def test_newest_customer_row_matches_the_rule(spark):
    from strata.plans.settings import SNAPSHOT_RUN
    from strata.plans.silver import silver_customers

    rnd = random.Random(13)
    names = [None, "Ann", " Ann", "Ann ", "\tAnn", "Bo", "bo", "Ann "]
    codes = [None, "M", "m", " M", "M ", "S", "s ", "X", "", "F", "f"]
    dates = [None, dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2019, 5, 5)]
    rows = [
        (
            rnd.choice([None, 1, 2, 3, 4, 5]),
            rnd.choice([None, "CK1", "CK2", " CK1"]),
            rnd.choice(names),
            rnd.choice(names),
            rnd.choice(codes),
            rnd.choice(codes),
            rnd.choice(dates),
        )
        for _ in range(600)
    ]
    df = spark.createDataFrame(
        rows,
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    got = sorted((tuple(r) for r in silver_customers(df, SNAPSHOT_RUN).drop("dwh_create_date").collect()), key=repr)
    assert got == sorted(_python_customers(rows), key=repr)


def _python_accepts(line: str, kinds: list[str]) -> bool:
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(",")
    if len(fields) != len(kinds):
        return False
    for value, kind in zip(fields, kinds):
        if value == "":
            continue
        if kind in ("int", "bigint"):
            digits = value[1:] if value.startswith("-") else value
            if not (digits and all(c in "0123456789" for c in digits)):
                return False
            bound = 2**31 if kind == "int" else 2**63
            if not -bound <= int(value) < bound:
                return False
        elif kind == "date":
            if len(value) != 10 or value[4] != "-" or value[7] != "-" or not (value[:4] + value[5:7] + value[8:]).isascii():
                return False
            try:
                dt.date(int(value[:4]), int(value[5:7]), int(value[8:]))
            except ValueError:
                return False
        elif kind == "timestamp":
            if len(value) != 19 or value[10] != " ":
                return False
            if not _python_accepts(value[:10], ["date"]):
                return False
            hh, mm, ss = value[11:13], value[14:16], value[17:19]
            if value[13] != ":" or value[16] != ":" or not all(p.isdigit() and p.isascii() for p in (hh, mm, ss)):
                return False
            if int(hh) > 23 or int(mm) > 59 or int(ss) > 59:
                return False
        elif len(value) > 50:
            return False
    return True


def test_line_parser_matches_the_layout_rules(spark):
    from pyspark.sql import functions as F

    from strata.sources import extracts

    rnd = random.Random(17)
    ints = ["1", "-7", "007", "+1", " 1", "1 ", "1e3", "2147483647", "2147483648", "-2147483648", "٣", "", "x", "9" * 25]
    dates = ["2024-02-29", "2023-02-29", "2023-1-01", "2023-01-01", "", "20230101", "2023-13-01", "0000-01-01"]
    stamps = ["2023-01-01 00:00:00", "2023-01-01 24:00:00", "2023-01-01 23:59:59", "2023-01-01T00:00:00", "", "2023-02-30 10:00:00"]
    texts = ["", "a", " a ", '"q"', "é" * 50, "é" * 51, "x" * 49 + " "]
    kinds = ["bigint", "string", "string", "int", "string", "timestamp", "timestamp"]
    pools = {"bigint": ints, "int": ints, "string": texts, "date": dates, "timestamp": stamps}
    rows = []
    for n in range(1500):
        fields = [rnd.choice(pools[k]) for k in kinds]
        if n % 50 == 0:
            fields = fields[:-1]
        line = ",".join(fields) + ("\r" if n % 3 == 0 else "")
        rows.append(("f.csv", "crm_prd_info", n + 2, line))
    header = [("f.csv", "crm_prd_info", 1, "header")]
    lines = spark.createDataFrame(header + rows, "file_name string, target_table string, line_no bigint, line string").withColumn(
        "arrived_at", F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")
    )
    reasons = {r.line_no: r.reason for r in extracts.checked_lines(lines, ("crm_prd_info",)).collect()}
    for _, _, line_no, line in rows:
        assert (reasons[line_no] is None) == _python_accepts(line, kinds), (line, reasons[line_no])
