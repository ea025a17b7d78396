"""Survival, price periods and sales levels against plain versions on random rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import numpy as np
import pytest

from strata import jobs
from strata.plans import trends

FACT = "customer_key long, product_key long, order_date date, sales_amount int"
AS_OF = dt.date(2026, 1, 1)


def test_survival_counts_active_customers_as_censored(spark):
    rng = random.Random(1)
    day = lambda: dt.date(2019, 1, 1) + dt.timedelta(rng.randrange(2556))
    rows = [(rng.choice([None, *range(150)]), 1, rng.choice([day(), day(), None]), 5) for _ in range(500)]
    seen = {}
    for customer, _, date, _ in rows:
        if customer is not None and date is not None:
            seen.setdefault(customer, []).append(date)
    people = []
    for dates in seen.values():
        first, last = min(dates), max(dates)
        people.append((first.year, (last.year - first.year) * 12 + last.month - first.month, (AS_OF - last).days > 365))
    want = {}
    for year in {p[0] for p in people}:
        left = 1.0
        for months in sorted({m for y, m, gone in people if y == year and gone}):
            at_risk, stopped = sum(y == year and m >= months for y, m, _ in people), sum(p == (year, months, True) for p in people)
            left *= 1 - stopped / at_risk
            want[year, months] = (at_risk, stopped, pytest.approx(left))
    got = {(r.start_year, r.months): (r.at_risk, r.stopped, r.survival) for r in trends.customer_survival(spark.createDataFrame(rows, FACT), AS_OF).collect()}
    assert got == want


def test_price_periods_match_a_plain_scan(spark):
    rng = random.Random(2)
    lines = [(rng.choice(["a1", "A1 ", "b", " b", None]), rng.choice([None, *(dt.date(2025, 1, d) for d in range(1, 25))]), rng.choice([5, 5, 5, 0, -2, None])) for _ in range(400)]
    days = {}
    for product, date, price in lines:
        if None not in (product, date, price):
            key = (product.rstrip(" ").upper(), date, price)
            days[key] = days.get(key, 0) + 1
    want = []
    for product, some in groupby(sorted(days), key=lambda k: k[0]):
        before = None
        for price, run in groupby(some, key=lambda k: k[2]):
            run = list(run)
            want.append((product, run[0][1], run[-1][1], price, before, sum(days[k] for k in run)))
            before = price
    found = trends.product_price_history(spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_price int"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def plain_levels(x, least):
    """Every allowed split, the best one by cost, number of levels and starts."""
    penalty = math.log(len(x)) * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (len(x) - 1)

    def splits(start):
        yield [start]
        for nxt in range(start + least, len(x) - least + 1):
            for rest in splits(nxt):
                yield [start, *rest]

    def cost(starts):
        parts = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
        return round(sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + penalty for p in parts), 6)

    return min(splits(0), key=lambda s: (cost(s), len(s), s))


def test_levels_are_the_best_of_all_splits():
    rng = random.Random(3)
    for n in [*range(4, 26), 25, 25]:
        x = [rng.choice([0, 40]) * (i // 6 % 2) + rng.randrange(rng.choice([1, 9])) for i in range(n)]
        assert trends.level_starts(np.array(x), 3) == (plain_levels(x, 3) if n >= 6 else [0])
    assert trends.level_starts(np.full(60, 7)) == [0] and trends.level_starts(np.array([1, 90])) == [0]


def test_a_shift_is_reported_with_its_months(spark):
    month = lambda k: dt.date(2020 + k // 12, k % 12 + 1, 9)
    rows = [(1, 1, month(k), 100 if k < 14 else 300) for k in range(24)] + [(1, 2, month(20), 50), (1, None, month(1), 5), (1, 1, None, 5)]
    products = spark.createDataFrame([(1, "P-1"), (2, "P-2")], "product_key long, product_number string")
    got = trends.sales_level_shifts(spark.createDataFrame(rows, FACT), products).orderBy("product_key", "start_month").collect()
    d = dt.date
    assert [tuple(r) for r in got] == [
        (1, d(2020, 1, 1), d(2021, 2, 1), "P-1", 100.0, None),
        (1, d(2021, 3, 1), d(2021, 12, 1), "P-1", 300.0, 200.0),
        (2, d(2021, 9, 1), d(2021, 12, 1), "P-2", 12.5, None),
    ]


@pytest.mark.parametrize("name", ["customer_survival", "product_price_history", "sales_level_shifts"])
def test_jobs_run_on_odd_tables(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() > 0
