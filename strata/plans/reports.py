"""Analytic reports over the gold star schema.

Sums are partially aggregated before any shuffle, so hot products or customers
cost one row per map task.  Reports that count different orders or customers per
product, customer or month shuffle the lines first: few of these values repeat within a task.  Windows only
run over already-aggregated rows (months, categories, a product's years).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.operators.joins import NULL_GROUPS, is_small, skew_safe_left_join


def _sum_bigint(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(_sum_bigint(c), F.lit(0).cast("bigint"))


def _with_distinct_counts(rows: DataFrame, group: str, counted: dict[str, str], sums: dict[str, Column]) -> DataFrame:
    """Per group, how many different values each column of ``counted`` has, and bigint sums.

    Most values are new to their group, so looking for repeats before the shuffle
    would hold each task's rows in memory.  Each row is shuffled once per counted
    column; the first of these carries the amounts.
    """
    amounts = list(sums)
    entries = [
        F.struct(F.lit(k).alias("_kind"), F.col(c).cast("string").alias("_value"), *[(sums[a] if k == 0 else F.lit(None)).cast("bigint").alias(a) for a in amounts])
        for k, c in enumerate(counted.values())
    ]
    # Rows without a value are no repeats of each other and are spread over tasks.
    spread = F.when(F.col("_value").isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(NULL_GROUPS))).otherwise(F.lit(0))
    filed = rows.select("*", F.inline(F.array(*entries)).alias("_kind", "_value", *[f"_sum_{a}" for a in amounts]))
    filed = filed.where("_kind = 0 or _value is not null").select(group, "_kind", "_value", spread.alias("_spread"), *[f"_sum_{a}" for a in amounts])
    key = [group, "_kind", "_value", "_spread"]
    values = filed.repartition(*key).groupBy(*key).agg(*[F.sum(f"_sum_{a}").alias(f"_sum_{a}") for a in amounts])
    return values.groupBy(group).agg(
        *[F.count_if((F.col("_kind") == k) & F.col("_value").isNotNull()).alias(name) for k, name in enumerate(counted)],
        *[F.sum(f"_sum_{a}").alias(a) for a in amounts],
    )


def _with_attrs(rows: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Attach dimension attributes to rows by surrogate key (NULL key or miss gives NULL).

    The dimension is broadcast when its materialised row count allows; otherwise
    NULL keys bypass the join and hot keys (one customer with a large share of
    the fact) are split off, so no reducer receives a whole hot key.
    """
    small = is_small(dim)
    right = dim.select(F.col(key).alias("_dim_key"), *attrs)
    return skew_safe_left_join(rows, right, key, "_dim_key", right_is_small=small).drop("_dim_key")


def _with_product_attrs(fact: DataFrame, dim_products: DataFrame, attrs: list[str]) -> DataFrame:
    return _with_attrs(fact, dim_products, "product_key", attrs)


def _with_customer_attrs(fact: DataFrame, dim_customers: DataFrame, attrs: list[str]) -> DataFrame:
    return _with_attrs(fact, dim_customers, "customer_key", attrs)


def report_customers(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, lines, sales, units and first/last order date per customer with fact rows.

    Lines are shuffled before their orders are told apart, which needs little memory then.
    """
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .repartition("customer_key", "order_number")
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum_bigint("sales_amount").alias("total_sales"),
            _sum_bigint("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    # A customer key names exactly one dimension row, so this join cannot multiply rows.
    dim = dim_customers.select("customer_key", "customer_id", "customer_number")
    return per_customer.join(dim, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "customer_number",
        "orders",
        "lines",
        "total_sales",
        "total_quantity",
        "first_order_date",
        "last_order_date",
    )


def report_products(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units, sales, orders and distinct buyers per product with fact rows."""
    per_product = _with_distinct_counts(
        fact.where(F.col("product_key").isNotNull()).select("product_key", "order_number", "customer_key", "quantity", "sales_amount"),
        "product_key",
        {"orders": "order_number", "buyers": "customer_key"},
        {"units": F.col("quantity"), "total_sales": F.col("sales_amount")},
    )
    dim = dim_products.select("product_key", "product_number", "product_name", "category")
    return per_product.join(dim, "product_key", "left").select(
        "product_key", "product_number", "product_name", "category", "units", "total_sales", "orders", "buyers"
    )


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Sales, units, orders, active customers and lines per calendar month of the order date."""
    dated = fact.where(F.col("order_date").isNotNull())
    return _with_distinct_counts(
        dated.select(month_start("order_date").alias("month"), "order_number", "customer_key", "quantity", "sales_amount"),
        "month",
        {"orders": "order_number", "customers": "customer_key"},
        {"total_sales": F.col("sales_amount"), "total_quantity": F.col("quantity"), "lines": F.lit(1)},
    ).select("month", "total_sales", "total_quantity", "orders", "customers", "lines")


def sales_by_category_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales by (category, order year) with per-category subtotals and a grand total (a rollup)."""
    rows = _with_product_attrs(fact.where(F.col("order_date").isNotNull()), dim_products, ["category"])
    rolled = (
        rows.withColumn("order_year", F.year("order_date"))
        .rollup("category", "order_year")
        .agg(
            F.grouping_id().alias("_gid"),
            _sum_bigint("sales_amount").alias("total_sales"),
            _sum_bigint("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    level = F.when(F.col("_gid") == 0, "category_year").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(
        level.alias("level"), "category", F.col("order_year").cast("int"), "total_sales", "total_quantity", "lines"
    )


def sales_by_country_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales, active customers and orders by customer country and order year."""
    rows = _with_customer_attrs(fact.where(F.col("order_date").isNotNull()), dim_customers, ["country"])
    return rows.groupBy("country", F.year("order_date").alias("order_year")).agg(
        _sum_bigint("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Total sales per product key (0 when every amount is NULL)."""
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum_or_zero("sales_amount").alias("total_sales"))
    )


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products per category; ties share a rank, so ties at the cut stay."""
    totals = _with_product_attrs(product_totals(fact), dim_products, ["category", "product_name"])
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return (
        totals.withColumn("sales_rank", F.rank().over(w))
        .where(F.col("sales_rank") <= top)
        .select("category", "product_key", "product_name", "total_sales", F.col("sales_rank").cast("int"))
    )


def category_share_of_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's total sales and its share of the whole."""
    rows = _with_product_attrs(fact, dim_products, ["category"])
    per_category = rows.groupBy("category").agg(_sum_or_zero("sales_amount").alias("total_sales"))
    # One row per category: a global window over this small result is cheap.
    whole = F.sum("total_sales").over(Window.partitionBy())
    return per_category.select("category", "total_sales", (F.col("total_sales") / whole).alias("share"))


def running_total_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales, the running total within the year and a three-month moving average."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(_sum_or_zero("sales_amount").alias("total_sales"))
    )
    in_year = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    last_three = Window.orderBy("month").rowsBetween(-2, 0)
    return monthly.select(
        "month",
        "total_sales",
        F.sum("total_sales").over(in_year).cast("bigint").alias("running_total"),
        F.avg("total_sales").over(last_three).alias("moving_avg"),
    )


def product_yearly_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each product's yearly sales against its own average year and the year before."""
    yearly = (
        fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(_sum_or_zero("sales_amount").alias("total_sales"))
    )
    per_product = Window.partitionBy("product_key")
    by_year = Window.partitionBy("product_key").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("total_sales").over(by_year))
    perf = yearly.select(
        "product_key",
        "order_year",
        "total_sales",
        F.avg("total_sales").over(per_product).alias("avg_sales"),
        prev_sales.alias("prev_year_sales"),
    )
    named = _with_product_attrs(perf, dim_products, ["product_name"])
    return named.select(
        "product_key",
        F.col("order_year").cast("int"),
        "product_name",
        "total_sales",
        "avg_sales",
        (F.col("total_sales") - F.col("avg_sales")).alias("diff_from_avg"),
        "prev_year_sales",
        (F.col("total_sales") - F.col("prev_year_sales")).alias("yoy_change"),
    )


def customer_demographic_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales, customers and orders by gender, marital status and birth decade."""
    rows = _with_customer_attrs(
        fact.where(F.col("customer_key").isNotNull()), dim_customers, ["gender", "marital_status", "birthdate"]
    )
    decade = (F.floor(F.year("birthdate") / 10) * 10).cast("int")
    return rows.groupBy("gender", "marital_status", decade.alias("birth_decade")).agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum_bigint("sales_amount").alias("total_sales"),
    )


def order_fulfilment_monthly(fact: DataFrame) -> DataFrame:
    """Lines, shipped lines, mean days to ship and late lines per order month."""
    days = F.datediff("shipping_date", "order_date")
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("shipping_date").alias("shipped_lines"),
            F.avg(days).alias("avg_days_to_ship"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
        )
    )


def customer_cohorts_monthly(fact: DataFrame) -> DataFrame:
    """Customers per (first-order month, months since), for retention curves.

    Activity is first reduced to distinct (customer, month) pairs, so the window
    that finds each customer's cohort sees at most one row per active month.
    """
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = active.select("customer_key", "month", cohort.alias("cohort_month"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def repeat_customers_yearly(fact: DataFrame) -> DataFrame:
    """Per order year: buying customers, those with at least two orders, and their share."""
    per_customer_year = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "customer_key")
        .agg(F.count_distinct("order_number").alias("_orders"))
    )
    return (
        per_customer_year.groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
        .select(
            F.col("order_year").cast("int"),
            "customers",
            "repeat_customers",
            (F.col("repeat_customers") / F.col("customers")).alias("repeat_share"),
        )
    )


def report_customer_lifetime(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer: first and last order, lifespan, average days between orders and average order value.

    Fact rows without a customer key are left out.  Averages over orders are
    NULL for customers with fewer than two dated orders (days between) or with
    no order number (order value).
    """
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("orders"),
            _sum_or_zero("sales_amount").alias("total_sales"),
        )
    )
    lifespan = F.datediff("last_order_date", "first_order_date")
    dim = dim_customers.select("customer_key", "customer_id")
    return per_customer.join(dim, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "first_order_date",
        "last_order_date",
        lifespan.alias("lifespan_days"),
        "orders",
        F.when(F.col("orders") >= 2, lifespan / (F.col("orders") - 1)).alias("avg_days_between_orders"),
        F.when(F.col("orders") > 0, F.col("total_sales") / F.col("orders")).alias("avg_order_value"),
    )


def sales_by_product_line_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, units and lines per order month and decoded product line (NULL line: no product)."""
    rows = _with_product_attrs(fact.where(F.col("order_date").isNotNull()), dim_products, ["product_line"])
    return rows.groupBy(month_start("order_date").alias("month"), "product_line").agg(
        _sum_bigint("sales_amount").alias("total_sales"),
        _sum_bigint("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_customer_age_band(fact: DataFrame, dim_customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers, orders and sales per ten years of age on the as-of date (NULL band: no birth date)."""
    rows = _with_customer_attrs(fact.where(F.col("customer_key").isNotNull()), dim_customers, ["birthdate"])
    birthday = F.month("birthdate") * 100 + F.day("birthdate")
    age = F.lit(as_of.year) - F.year("birthdate") - F.when(birthday > as_of.month * 100 + as_of.day, 1).otherwise(0)
    return rows.groupBy((F.floor(age / 10) * 10).cast("int").alias("age_band")).agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum_bigint("sales_amount").alias("total_sales"),
    )


def late_shipments_by_product(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product with shipped lines, how many of them left after their due date."""
    shipped = (
        fact.where(F.col("product_key").isNotNull() & F.col("shipping_date").isNotNull())
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("shipped_lines"), F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"))
    )
    return _with_product_attrs(shipped, dim_products, ["product_number", "product_name"]).select(
        "product_key", "product_number", "product_name", "shipped_lines", "late_lines", (F.col("late_lines") / F.col("shipped_lines")).alias("late_share")
    )


def product_margin_yearly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product number and order year, at the cost in force on each order date.

    Lines are first summed per product and day, so the as-of join to the product
    versions sees no hot product.  Of versions that start on one day, the one
    with the highest id counts.  Lines without a version, amount or quantity are
    counted but not costed.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(costed).alias("complete"),
            F.sum(F.when(costed, F.col("sls_sales").cast("bigint"))).alias("sales"),
            F.sum(F.when(costed, F.col("sls_quantity").cast("bigint"))).alias("quantity"),
        )
    )
    chosen = F.max(F.struct("prd_id", "prd_cost"))["prd_cost"]
    starts = products.where("prd_start_dt is not null").groupBy(match_key("prd_key").alias("number"), F.col("prd_start_dt").alias("since")).agg(chosen.alias("cost"))
    until = F.lead("since").over(Window.partitionBy("number").orderBy("since"))
    versions = starts.withColumn("until", until)
    in_force = (F.col("product_number") == F.col("number")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    known = F.col("number").isNotNull() & (F.col("complete") > 0)
    return (
        daily.join(versions, in_force, "left")
        .groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(known, F.col("complete")).otherwise(0)).alias("costed_lines"),
            F.sum(F.when(known, F.col("sales"))).alias("total_sales"),
            F.sum(F.when(known, F.col("cost") * F.col("quantity"))).alias("total_cost"),
        )
        .withColumn("margin", F.col("total_sales") - F.col("total_cost"))
    )
