"""Reports on change over time: how long customers stay, price periods, and lasting shifts of a product's sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key, month_start

#: A customer without an order for so many days has stopped buying.
STOPPED_AFTER_DAYS = 365
#: A lasting level holds for so many months at least.
LEVEL_MONTHS = 6


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def customer_survival(fact: DataFrame, as_of: dt.date, stopped_after_days: int = STOPPED_AFTER_DAYS) -> DataFrame:
    """Kaplan-Meier survival of customers per year of their first order.

    One row per start_year and months of tenure at which customers stopped:
    at_risk had at least that tenure, stopped ended with it, and survival is the
    chance to stay longer.  Customers who still buy count as long as they were
    observed, so recent ones are not mistaken for lost ones.  Lines without a
    customer or order date don't count.
    """
    rows = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    customers = rows.groupBy("customer_key").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    stopped = F.col("last") < F.date_sub(F.lit(as_of), stopped_after_days)
    # One row per year and month of tenure from here on.
    tenures = customers.groupBy(F.year("first").alias("start_year"), (_month_number("last") - _month_number("first")).alias("months")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(stopped).alias("stopped")
    )
    year = Window.partitionBy("start_year")
    at_risk = F.sum("customers").over(year.orderBy(F.desc("months")))
    # Months without a stop have a factor of 1.
    survival = F.product(1 - F.col("stopped") / F.col("at_risk")).over(year.orderBy("months").rowsBetween(Window.unboundedPreceding, 0))
    found = tenures.withColumn("at_risk", at_risk).withColumn("survival", survival).where(F.col("stopped") > 0)
    return found.select("start_year", "months", "at_risk", "stopped", "survival")


def product_price_history(sales: DataFrame) -> DataFrame:
    """Periods in which a product sold at one price, with the price before.

    Days without sales don't end a period; of several prices on one day the
    lower comes first.  Lines without a product, date or price don't count,
    prices of zero or less do.  Products are told apart without regard to case
    and trailing spaces.
    """
    known = sales.select(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("date"), F.col("sls_price").alias("price")).dropna()
    # A frequent product has one row per day and price from here on.
    days = known.groupBy("product_number", "date", "price").agg(F.count(F.lit(1)).alias("lines"))
    in_time = Window.partitionBy("product_number").orderBy("date", "price")
    begins = ~F.col("price").eqNullSafe(F.lag("price").over(in_time))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_time))
    periods = numbered.groupBy("product_number", "period", "price").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("lines").alias("lines"))
    before = F.lag("price").over(Window.partitionBy("product_number").orderBy("period"))
    return periods.select("product_number", "first_date", "last_date", "price", before.alias("previous_price"), "lines")


def level_starts(series: np.ndarray, least: int = LEVEL_MONTHS) -> list[int]:
    """Where the levels of a series begin: the split with the least squared deviations plus a penalty per level.

    The penalty is the mean squared step between neighbours times the logarithm
    of the length.  Ties go to fewer levels, then to earlier starts.
    """
    n = len(series)
    if n < 2 * least:
        return [0]
    x = series.astype(float) - series.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    penalty = np.log(n) * np.mean(np.diff(x) ** 2)
    # Differences below this are rounding.
    same = 1e-9 * (squares[-1] + penalty)
    cost, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(least, n + 1):
        begin = np.arange(0, end - least + 1)
        deviation = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + np.maximum(deviation, 0.0) + penalty
        cost[end] = total.min()
        if np.isfinite(cost[end]):
            tied = ((*starts[b], int(b)) for b in np.flatnonzero(total <= cost[end] + same))
            starts[end] = min(tied, key=lambda s: (len(s), s))
    return list(starts[n])


def sales_level_shifts(fact: DataFrame, dim_products: DataFrame, least: int = LEVEL_MONTHS) -> DataFrame:
    """Spans of months in which a product's sales kept one level, with the change from the span before.

    A product's series runs from its first month to the last month of any
    product; months without sales are 0.  Lines without a product or order date
    don't count.
    """
    rows = fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    monthly = rows.groupBy("product_key", month_start("order_date").alias("month")).agg(F.coalesce(F.sum(F.col("sales_amount").cast("bigint")), F.lit(0)).alias("sales"))
    # One short list per product.
    series = monthly.groupBy("product_key").agg(F.collect_list(F.struct(_month_number("month").alias("month"), "sales")).alias("sales"))
    last = rows.agg(F.max(_month_number("order_date"))).first()[0]

    @F.pandas_udf("array<struct<start:int,stop:int,mean_sales:double>>")
    def levels(lists: pd.Series) -> pd.Series:
        found = []
        for months in lists:
            first = min(m["month"] for m in months)
            filled = np.zeros(last - first + 1, np.int64)
            for m in months:
                filled[m["month"] - first] = m["sales"]
            starts = level_starts(filled, least)
            found.append([{"start": first + a, "stop": first + b - 1, "mean_sales": float(filled[a:b].mean())} for a, b in zip(starts, [*starts[1:], len(filled)], strict=True)])
        return pd.Series(found)

    each = series.select("product_key", F.explode(levels("sales")).alias("x"))
    month = lambda number: F.make_date(F.floor((number - 1) / 12).cast("int"), ((number - 1) % 12 + 1).cast("int"), F.lit(1))
    change = F.col("x.mean_sales") - F.lag("x.mean_sales").over(Window.partitionBy("product_key").orderBy("x.start"))
    spans = each.select("product_key", month(F.col("x.start")).alias("start_month"), month(F.col("x.stop")).alias("end_month"), "x.mean_sales", change.alias("change"))
    named = spans.join(dim_products.select("product_key", "product_number"), "product_key", "left")
    return named.select("product_key", "start_month", "end_month", "product_number", "mean_sales", "change")
