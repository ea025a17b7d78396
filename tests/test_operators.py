"""Properties of the generic operators on rows built here, including odd ones."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import keep_latest, version_end_date
from strata.operators.joins import skew_safe_left_join
from strata.operators.keys import with_surrogate_key
from strata.operators.sketches import frequent_items


def test_surrogate_keys_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, *range(50)]), rnd.choice(["a", "b", None, "c"]), i % 7) for i in range(2000)]
    rows += [(5, "a", 1)] * 5  # identical rows are interchangeable
    df = spark.createDataFrame(rows, "k int, s string, x int").repartition(13)
    keyed = with_surrogate_key(df, ["k", "s", "x"], "sk")
    got = sorted((r.sk, r.k, r.s, r.x) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    w = Window.orderBy(F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("x").asc_nulls_first())
    expected = sorted((r.sk, r.k, r.s, r.x) for r in df.select(F.row_number().over(w).alias("sk"), "*").collect())
    assert got == expected


def test_keyed_table_reads_without_exchanges(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), "id")
    plan = with_surrogate_key(df, ["k", "id"], "sk")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Window" not in plan


def test_keep_latest_nulls_and_ties(spark):
    rows = [
        (1, "2020-01-01", "b"),
        (1, "2021-01-01", "z"),
        (1, None, "a"),
        (2, None, "x"),
        (2, "2019-05-05", "y"),
        (None, "2020-01-01", "q"),
        (None, "2020-01-01", "p"),
        (None, None, "r"),
        (3, "2020-01-01", "b"),
        (3, "2020-01-01", "a"),
    ]
    df = spark.createDataFrame(rows, "id int, d string, v string").withColumn("d", F.to_date("d"))
    order = [F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first()]
    got = sorted(((r.id if r.id is not None else -1), r.v) for r in keep_latest(df, ["id"], order).collect())
    assert got == [(-1, "p"), (1, "z"), (2, "y"), (3, "a")]


def test_version_end_dates(spark):
    rows = [("K", "2020-01-01", 1), ("K", "2020-03-01", 2), ("K", "2020-03-01", 3), ("L", "2021-01-01", 4)]
    df = spark.createDataFrame(rows, "k string, s string, id int").withColumn("s", F.to_timestamp("s"))
    end = version_end_date("s", ["k"], [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()])
    got = {r.id: r.e for r in df.select("id", end.alias("e")).collect()}
    assert str(got[1]) == "2020-02-29"
    assert str(got[2]) == "2020-02-29"  # tied starts end before they start
    assert got[3] is None and got[4] is None


def _canon(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_skew_split_matches_plain_left_join(spark):
    rnd = random.Random(11)
    # One hot key holds a third of the probe rows; NULL keys and misses included.
    left_rows = [(("hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", "miss", None])), i) for i in range(3000)]
    right_rows = [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), ("b", 5), (None, 6), ("c", 7)]
    left = spark.createDataFrame(left_rows, "lk string, lv int")
    right = spark.createDataFrame(right_rows, "rk string, rv int")
    plain = left.join(right, F.col("lk") == F.col("rk"), "left").select("lk", "lv", "rk", "rv")
    expected = _canon(plain)
    for rows in (0, 10**6):
        assert _canon(skew_safe_left_join(left, right, "lk", "rk", broadcast_rows=rows).select("lk", "lv", "rk", "rv")) == expected


def test_frequent_items_bounds(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [None] * 50
    values += [f"k{rnd.randrange(4000)}" for _ in range(6705)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    n = len(values)
    found = {r.item: r.estimate for r in frequent_items(df, "v", 0.01, 0.001).collect()}
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in found
        if count < 0.009 * n:
            assert key not in found
    for key, est in found.items():
        assert exact[key] - 0.001 * n <= est <= exact[key]


def test_salted_basket_pairs_match_unsalted(spark):
    from strata.plans.analytics import product_pairs_in_orders

    rnd = random.Random(2)
    rows = []
    # One huge order, a few ordinary ones, NULL order numbers and NULL products.
    for p in range(60):
        rows.append(("SO1", p))
        rows.append(("SO1", p))
    for o in range(2, 40):
        for _ in range(rnd.randint(1, 5)):
            rows.append((f"SO{o}", rnd.randint(0, 70)))
    rows += [(None, 3), (None, 4), ("SO2", None)]
    fact = spark.createDataFrame(rows, "order_number string, product_key bigint")
    plain = _canon(product_pairs_in_orders(fact, hot_basket_products=10**6))
    salted = _canon(product_pairs_in_orders(fact, hot_basket_products=20, salt_buckets=7))
    assert plain == salted
    brute = {}
    baskets = {}
    for o, p in rows:
        if o is not None and p is not None:
            baskets.setdefault(o, set()).add(p)
    for items in baskets.values():
        items = sorted(items)
        for i, x in enumerate(items):
            for y in items[i + 1 :]:
                brute[(x, y)] = brute.get((x, y), 0) + 1
    assert plain == sorted((a, b, n) for (a, b), n in brute.items())


def test_semi_and_anti_joins_on_every_path(spark):
    from strata.operators.joins import rows_matching, rows_not_matching

    rnd = random.Random(4)
    left_rows = [(("hot" if i % 3 == 0 else rnd.choice(["a", "b", "miss", None])), i) for i in range(2000)]
    right_rows = [("hot",), ("hot",), ("a",), (None,), ("zzz",)]
    left = spark.createDataFrame(left_rows, "k string, v int")
    right = spark.createDataFrame(right_rows, "rk string")
    want_semi = sorted((k, v) for k, v in left_rows if k in {"hot", "a"})
    want_anti = sorted(((k or "<null>"), v) for k, v in left_rows if k not in {"hot", "a"})
    for options in ({}, {"broadcast_rows": 0}):
        semi = sorted(tuple(r) for r in rows_matching(left, right, F.col("k"), F.col("rk"), **options).collect())
        anti = _canon(rows_not_matching(left, right, F.col("k"), F.col("rk"), **options))
        assert semi == want_semi
        assert anti == want_anti


def test_distributed_version_end_matches_window(spark):
    from strata.operators.history import with_version_end

    rnd = random.Random(9)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 2 == 0 else rnd.choice(["A", "B", None, "C"])
        day = rnd.choice([None] + list(range(1, 400)))
        start = None if day is None else f"2020-01-01 {rnd.randint(0, 23):02d}:00:00"
        rows.append((key, start, day, i))
    df = (
        spark.createDataFrame(rows, "k string, s string, d int, id int")
        .withColumn("s", F.when(F.col("d").isNotNull(), F.to_timestamp_ntz(F.expr("date_add(to_date(s), d)"))))
        .drop("d")
    )
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()]
    def text(frame):
        return sorted(tuple(str(v) for v in r) for r in frame.collect())

    plain = text(with_version_end(df, "s", "k", order, "e"))
    distributed = text(with_version_end(df, "s", "k", order, "e", max_group_rows=10))
    assert plain == distributed
    assert sum(1 for r in plain if r[3] != "None") > 1000
