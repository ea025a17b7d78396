"""Approximate dashboards, market-basket pairs, customer segments and a sales forecast.

Approximate reports use mergeable sketches (HLL, quantile summaries,
Misra-Gries) so their cost is one pass with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize
from strata.operators.sketches import frequent_items

# Accuracy targets of the approximate reports.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_ERROR = 0.001


def approx_customers_per_month(fact: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct customers per order month."""
    rows = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return rows.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).cast("bigint").alias("approx_customers"),
    )


def approx_sales_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per order year."""
    rows = fact.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select(
        "order_year",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_frequent_products(bronze_sales: DataFrame) -> DataFrame:
    """Product numbers on at least 1% of sales lines, with counts estimated within 0.1% of all lines."""
    found = frequent_items(bronze_sales, "sls_prd_key", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR)
    return found.select(F.col("item").alias("sls_prd_key"), F.col("estimate").alias("approx_lines"), "share")


# An order with more distinct products than this has its pairs formed by
# SALT_BUCKETS tasks instead of one.
HOT_BASKET_PRODUCTS = 2_000
BASKET_SALT_BUCKETS = 32


def product_pairs_in_orders(
    fact: DataFrame, hot_basket_products: int = HOT_BASKET_PRODUCTS, salt_buckets: int = BASKET_SALT_BUCKETS
) -> DataFrame:
    """Number of orders containing each unordered pair of different products.

    Lines are first reduced to distinct (order, product) with map-side
    aggregation, so repeated lines of a hot product cost nothing extra.  Pairs
    are formed by a self-join on the order number and counted with partial
    aggregation in the same stage.  Orders with more than
    ``hot_basket_products`` distinct products are salted: one side is split by a
    hash of the product into ``salt_buckets`` groups and the other side is
    repeated per group, so the pairs of one huge order are formed by many tasks.
    A NULL order number is not an order, as in every distinct-order count.
    """
    baskets = materialize(
        fact.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
        .select("order_number", "product_key")
        .distinct(),
        "baskets",
    )
    sizes = baskets.groupBy("order_number").agg(F.count(F.lit(1)).alias("_products"))
    hot = materialize(
        sizes.where(F.col("_products") > hot_basket_products).select(F.col("order_number").alias("_hot_order"), F.lit(True).alias("_is_hot")),
        "large-orders",
    )
    flagged = baskets.join(broadcast_if_small(hot), F.col("order_number") == F.col("_hot_order"), "left")
    cold = flagged.where(F.col("_is_hot").isNull())
    big = flagged.where(F.col("_is_hot"))

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(F.col("order_number").alias(f"_order_{suffix}"), F.col("product_key").alias(f"product_{suffix}"))

    a, b = side(cold, "a"), side(cold, "b")
    cold_pairs = a.join(b, (F.col("_order_a") == F.col("_order_b")) & (F.col("product_a") < F.col("product_b")))

    salted_a = side(big, "a").withColumn("_salt", F.pmod(F.hash("product_a"), F.lit(salt_buckets)))
    salted_b = side(big, "b").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    hot_pairs = salted_a.join(
        salted_b,
        (F.col("_order_a") == F.col("_order_b"))
        & (salted_a["_salt"] == salted_b["_salt"])
        & (F.col("product_a") < F.col("product_b")),
    )
    pairs = cold_pairs.select("product_a", "product_b").unionByName(hot_pairs.select("product_a", "product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


# Customer segments ---------------------------------------------------------------------------

SEGMENTS = 4
SEGMENT_SEED = 7


def customer_rfm(sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency (days before the day after the last order in the data), frequency (orders) and spend per customer.

    Lines are aggregated per customer id first (partial aggregation), then given
    the customer's surrogate key; ids with several dimension rows keep the
    smallest key so each customer is counted once.
    """
    dated = sales.where(F.col("sls_cust_id").isNotNull())
    per_id = dated.groupBy("sls_cust_id").agg(
        F.max("sls_order_dt").alias("last_order"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("monetary"),
    )
    # One date for all customers: a plain aggregate, brought back as a single value.
    last_day = dated.agg(F.max("sls_order_dt")).first()[0]
    reference = F.date_add(F.lit(last_day), 1) if last_day is not None else F.lit(None).cast("date")
    keys = dim_customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.min("customer_key").alias("customer_key"))
    return (
        per_id.join(keys, "sls_cust_id")
        .select(
            "customer_key",
            F.col("sls_cust_id").alias("customer_id"),
            F.datediff(reference, F.col("last_order")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_segments(sales: DataFrame, dim_customers: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> DataFrame:
    """Cluster customers on log-scaled, standardised recency, frequency and spend with k-means.

    k-means iterates until the centres move less than its tolerance.  Segments
    are numbered 1..k by descending mean spend, so segment 1 holds the most
    valuable customers.  Customers with no dated order have no recency and are
    placed in segment 0.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = customer_rfm(sales, dim_customers)
    scored = rfm.where(F.col("recency_days").isNotNull()).select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=100, tol=1e-6),
        ]
    )
    clustered = pipeline.fit(scored).transform(scored)
    # One row per cluster: ranking clusters by mean spend is a tiny global window.
    order = (
        clustered.groupBy("_cluster")
        .agg(F.avg("monetary").alias("_spend"))
        .select("_cluster", F.row_number().over(Window.orderBy(F.col("_spend").desc(), "_cluster")).alias("segment"))
    )
    labelled = clustered.join(F.broadcast(order), "_cluster").select(
        "customer_key", "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )
    undated = rfm.where(F.col("recency_days").isNull()).select(
        "customer_key", "customer_id", "recency_days", "frequency", "monetary", F.lit(0).alias("segment")
    )
    return labelled.unionByName(undated)


# Forecast ------------------------------------------------------------------------------------

FORECAST_MONTHS = 3


def monthly_category_sales(sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales per (category, month); lines reach a category through the current product version."""
    prod = dim_products.select(F.upper(F.rtrim("product_number")).alias("_pn"), "category")
    rows = sales.where(F.col("sls_order_dt").isNotNull()).withColumn("_pn", F.upper(F.rtrim("sls_prd_key")))
    joined = rows.join(prod, "_pn", "left")
    return joined.groupBy("category", month_start("sls_order_dt").alias("month")).agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("sales")
    )


def sales_forecast_monthly(sales: DataFrame, dim_products: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast the next ``horizon`` months of sales per category: linear trend times monthly seasonality.

    Per category, a least-squares line is fitted to monthly sales against the
    month index (closed form from grouped sums), and each calendar month gets a
    seasonal factor: the mean ratio of actual sales to the fitted trend in that
    month of the year (1 when unknown).  Months without sales count as zero
    from a category's first month to the last month of the data, after which all
    forecasts start.  Sales without a category are a category of their own.  Everything is grouped
    aggregation over at most one row per category and month.
    """
    # One row per category and month, written once: every later step reads it.
    monthly = materialize(monthly_category_sales(sales, dim_products), "monthly-category-sales")
    # A struct that holds NULL equals another one, so the joins below keep the missing category.
    monthly = monthly.withColumn("category", F.struct("category"))
    index = (F.year("month") * 12 + F.month("month")).alias("t")
    last = monthly.agg(F.max(index)).first()[0]
    bounds = monthly.groupBy("category").agg(F.min(index).alias("t0"), F.lit(last).cast("int").alias("t1"))
    # Fill the gaps so a month without sales counts as zero.
    grid = bounds.select("category", F.explode(F.sequence("t0", "t1")).alias("t"))
    filled = grid.join(monthly.select("category", index, "sales"), ["category", "t"], "left").select(
        "category", "t", F.coalesce("sales", F.lit(0)).cast("double").alias("y")
    )
    fit = filled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("t").alias("t_last"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    line = fit.select("category", "t_last", slope.alias("slope"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = (
        filled.join(line, "category")
        .where(trend > 0)
        .groupBy("category", ((F.col("t") - 1) % 12).alias("moy"))
        .agg(F.avg(F.col("y") / trend).alias("season"))
    )
    future = line.select("*", F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t"))
    future = future.withColumn("moy", (F.col("t") - 1) % 12)
    forecast = future.join(seasonal, ["category", "moy"], "left")
    month = F.make_date(((F.col("t") - 1) / 12).cast("int"), ((F.col("t") - 1) % 12 + 1).cast("int"), F.lit(1))
    value = F.greatest(trend * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    return forecast.select(
        "category.category",
        month.alias("month"),
        value.alias("forecast_sales"),
        trend.alias("trend_sales"),
        F.coalesce("season", F.lit(1.0)).alias("seasonal_factor"),
    )
