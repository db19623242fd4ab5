"""Headline business figures over the published marts.

Scalars are single global aggregates (only partial results move). Top-k
queries use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition. ``top_products``
aggregates line revenue per product before it meets the product dimension,
so the big side of every join is reduced first.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.money import MONEY

# Order lines, and pairs of products in baskets, that one task holds, about.
AT_ONCE = 500_000
# More slices than tasks deal the baskets evenly.
SLICES_PER_TASK = 8


def one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side in one row.

    Each input must hold exactly one row (a global aggregate) and its own
    column names. The rows are stacked with ``unionByName`` and folded by one
    global aggregate that keeps, per column, the value of the frame that has
    it; no join, and so no cross product, is planned.
    """
    columns = [c for f in frames for c in f.columns]
    if len(set(columns)) != len(columns):
        raise ValueError(f"one_row needs distinct column names, got {columns}")
    stacked = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames
    )
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def total_revenue(fct_orders: DataFrame) -> DataFrame:
    """Sum of net revenue; NULL when the fact table is empty."""
    return fct_orders.agg(F.sum("net_revenue").cast(MONEY).alias("total_revenue"))


def valid_orders(fct_orders: DataFrame) -> DataFrame:
    """Number of fact rows that are valid sales."""
    return fct_orders.agg(F.count_if(F.col("is_valid_sale")).cast("bigint").alias("valid_orders"))


def avg_order_value(fct_orders: DataFrame) -> DataFrame:
    """Total net revenue over the number of valid sales, as an unrounded double."""
    return fct_orders.agg(
        F.try_divide(
            F.sum("net_revenue").cast("double"),
            F.count_if(F.col("is_valid_sale")).cast("double"),
        ).alias("avg_order_value")
    )


def headline_scalars(fct_orders: DataFrame) -> DataFrame:
    """The three headline scalars in one scan of the fact table."""
    total = F.sum("net_revenue").cast(MONEY)
    count = F.count_if(F.col("is_valid_sale")).cast("bigint")
    return fct_orders.agg(
        total.alias("total_revenue"),
        count.alias("valid_orders"),
        F.try_divide(total.cast("double"), count.cast("double")).alias("avg_order_value"),
    )


def top_products(
    stg_order_items: DataFrame, dim_products: DataFrame, fct_orders: DataFrame, k: int = 5
) -> DataFrame:
    """The k product names and categories with the highest line revenue of valid sales.

    A line counts once per valid fact row of its order (a repeated order
    counts twice) and only when its product is in the dimension. Products are
    grouped by cleaned name and category, not by id.
    """
    valid_copies = (
        fct_orders.where(F.col("is_valid_sale"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_product = (
        stg_order_items.select("order_id", "product_id", "line_revenue")
        .join(valid_copies, "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("line_revenue") * F.col("_copies")).alias("_revenue"))
    )
    per_name = (
        per_product.join(dim_products.select("product_id", "product_name", "category"), "product_id")
        .groupBy("product_name", "category")
        .agg(F.sum("_revenue").cast(MONEY).alias("revenue"))
    )
    return per_name.orderBy(
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("category"),
    ).limit(k)


def top_customers(customer_lifetime_value: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the highest lifetime revenue, ties by id."""
    return (
        customer_lifetime_value.select("customer_id", "segment", "lifetime_revenue")
        .orderBy(F.desc_nulls_last("lifetime_revenue"), F.asc_nulls_last("customer_id"))
        .limit(k)
    )


def revenue_by_channel(fct_orders: DataFrame) -> DataFrame:
    """Net revenue per channel as staged (case kept), largest first, ties by channel."""
    return (
        fct_orders.groupBy("channel")
        .agg(F.sum("net_revenue").cast(MONEY).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("channel"))
    )


def _as_ordered_list(df: DataFrame, order: list, fields: list[str], name: str) -> DataFrame:
    """Fold a small, already limited result into one array of structs, in ``order``."""
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    packed = ranked.agg(F.sort_array(F.collect_list(F.struct("_pos", *fields))).alias("_items"))
    return packed.select(
        F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)
    )


def headline_report(
    fct_orders: DataFrame,
    stg_order_items: DataFrame,
    dim_products: DataFrame,
    customer_lifetime_value: DataFrame,
    top_k_products: int = 5,
    top_k_customers: int = 3,
) -> DataFrame:
    """The run's headline figures in one row; lists keep their query order.

    The lists hold at most k rows each, and one row per sales channel, so
    they are small by construction.
    """
    products = _as_ordered_list(
        top_products(stg_order_items, dim_products, fct_orders, top_k_products),
        [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category")],
        ["product_name", "category", "revenue"],
        "top_products",
    )
    customers = _as_ordered_list(
        top_customers(customer_lifetime_value, top_k_customers),
        [F.desc_nulls_last("lifetime_revenue"), F.asc_nulls_last("customer_id")],
        ["customer_id", "segment", "lifetime_revenue"],
        "top_customers",
    )
    channels = _as_ordered_list(
        revenue_by_channel(fct_orders),
        [F.desc_nulls_last("revenue"), F.asc_nulls_last("channel")],
        ["channel", "revenue"],
        "revenue_by_channel",
    )
    return one_row(headline_scalars(fct_orders), products, customers, channels)


def revenue_consistency(
    fct_orders: DataFrame,
    daily_revenue: DataFrame,
    channel_revenue: DataFrame,
    customer_lifetime_value: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Revenue totals of the fact, daily, channel and lifetime views, side by side.

    ``unknown_customer_revenue`` is the net revenue of fact rows whose
    customer is missing from the dimension: exactly what separates the
    lifetime total from the others.
    """

    def total(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(name))

    # Revenue is summed per customer before the anti-join, so a customer
    # holding a large share of the orders crosses the shuffle once per
    # map partition.
    per_customer = fct_orders.groupBy("customer_id").agg(F.sum("net_revenue").alias("net_revenue"))
    unknown = per_customer.join(dim_customers.select("customer_id"), "customer_id", "left_anti")
    return one_row(
        total(fct_orders, "net_revenue", "fact_revenue"),
        total(daily_revenue, "revenue", "daily_total"),
        total(channel_revenue, "revenue", "channel_total"),
        total(customer_lifetime_value, "lifetime_revenue", "lifetime_total"),
        total(unknown, "net_revenue", "unknown_customer_revenue"),
    )


def session_steps(stg_events: DataFrame) -> DataFrame:
    """Per session its first time and, as 0 or 1, whether it had a view, an add to cart and a purchase."""
    t = F.col("event_type")
    return stg_events.groupBy("session_id").agg(
        F.min("event_ts").alias("started"),
        F.max((t == "view").cast("int")).alias("viewed"),
        F.max((t == "add_to_cart").cast("int")).alias("carted"),
        F.max((t == "purchase").cast("int")).alias("purchased"),
    )


def funnel_of_sessions(sessions: DataFrame) -> DataFrame:
    """The daily funnel over what :func:`session_steps` returns."""

    def reached(step: str) -> Column:
        return F.coalesce(F.sum(step), F.lit(0)).cast("bigint")

    per_day = sessions.groupBy(F.col("started").cast("date").alias("session_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        reached("viewed").alias("with_view"),
        reached("carted").alias("with_cart"),
        reached("purchased").alias("with_purchase"),
    )
    rate = (F.col("with_purchase") / F.col("sessions")).cast("double")
    return per_day.withColumn("purchase_rate", rate).orderBy(F.asc_nulls_last("session_date"))


def funnel_by_day(stg_events: DataFrame) -> DataFrame:
    """Daily shopping funnel: sessions started per day and how far they got.

    A session is every event with one session id. Its date is the date of its
    earliest event. Steps need not happen in order.
    """
    return funnel_of_sessions(session_steps(stg_events))


def conversion_by_segment(stg_events: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The shopping funnel per customer segment, over whole sessions.

    A session belongs to the smallest customer id among its events. Guests,
    unknown customers and those without a segment share the NULL row.
    """
    t = F.col("event_type")
    sessions = stg_events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        *(F.max(F.coalesce(t == step, F.lit(False))).alias(step) for step in ("view", "add_to_cart", "purchase")),
    )
    joined = sessions.join(dim_customers.select("customer_id", "segment"), "customer_id", "left")
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("view").alias("with_view"),
        F.count_if("add_to_cart").alias("with_cart"),
        F.count_if("purchase").alias("with_purchase"),
    )
    return per_segment.withColumn("purchase_rate", F.col("with_purchase") / F.col("sessions"))


def approx_daily_buyers(fct_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Valid orders and an estimate of distinct valid buyers per order date.

    The estimate is a HyperLogLog++ sketch per date: fixed memory per group,
    merged across partitions, and independent of row order and partitioning.
    A relative standard error of 1% (16,384 registers, about 12 KB per date and
    partition) keeps about 95% of dates within 2%; small days are counted
    almost exactly by the sketch's linear-counting range.
    """
    valid = F.col("is_valid_sale")
    return fct_orders.groupBy("order_date").agg(
        F.count_if(valid).cast("bigint").alias("orders"),
        F.approx_count_distinct(F.when(valid, F.col("customer_id")), relative_error)
        .cast("bigint")
        .alias("buyers_estimate"),
    ).orderBy(F.asc_nulls_last("order_date"))


def _valid_copies(fct_orders: DataFrame) -> DataFrame:
    """Per order id and month, how many valid rows the order fact has; mostly one."""
    valid = fct_orders.where("is_valid_sale AND order_id IS NOT NULL")
    month = F.trunc("order_date", "month").alias("month")
    return valid.groupBy("order_id", month).agg(F.count(F.lit(1)).alias("copies"))


def revenue_by_category_month(
    stg_order_items: DataFrame, dim_products: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Net revenue per month of the order date and product category.

    Lines are summed per product and month before they meet the catalog. The
    NULL month holds orders without a date, the NULL category unknown products.
    """
    sold = stg_order_items.join(_valid_copies(fct_orders), "order_id")
    per_product = sold.groupBy("month", "product_id").agg(F.sum(F.col("line_revenue") * F.col("copies")).alias("revenue"))
    named = per_product.join(dim_products.select("product_id", "category"), "product_id", "left")
    total = F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY)
    return named.groupBy("month", "category").agg(total.alias("net_revenue"))


def repeat_purchase_rate(dim_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per signup month: customers, those with two or more different valid orders, and their share."""
    valid = stg_orders.where("is_valid_sale").select("customer_id", "order_id")
    several = valid.groupBy("customer_id").agg((F.min("order_id") < F.max("order_id")).alias("again"))
    joined = dim_customers.join(several, "customer_id", "left")
    counted = joined.groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers")
    )
    return counted.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def product_profit(stg_order_items: DataFrame, dim_products: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per catalog product: units, revenue and profit of valid sales; profit is NULL without a cost.

    Units of lines without a price bring no profit and no cost.
    """
    sold = stg_order_items.join(_valid_copies(fct_orders), "order_id")
    units, revenue = F.col("quantity") * F.col("copies"), F.col("line_revenue") * F.col("copies")
    per_product = sold.groupBy("product_id").agg(
        F.sum(units).alias("units"),
        F.sum(revenue).alias("revenue"),
        F.sum(F.when(F.col("line_revenue").isNotNull(), units)).alias("priced_units"),
    )
    joined = dim_products.select("product_id", "cost").join(per_product, "product_id", "left")
    income = F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY))
    spent = F.col("cost") * F.coalesce("priced_units", F.lit(0)).cast("decimal(18,0)")
    return joined.select(
        "product_id",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        income.alias("revenue"),
        (income - spent).cast(MONEY).alias("profit"),
    )


def products_bought_together(order_items: DataFrame, orders: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """Every pair of products that share a basket, and how much more often than by chance.

    A basket is a valid order with lines; it holds each of its products once.
    ``lift`` above 1 means that the two are bought together more often than
    their own popularity explains. The work is dealt to as many tasks as it needs, with about
    ``at_once`` lines or pairs each. Pairs are counted within slices of the baskets first, so one that
    very many baskets hold comes to its last task as one row per slice.
    """
    valid = orders.where("is_valid_sale").select("order_id", F.lit(None).cast("bigint").alias("product_id"), F.lit(0).alias("line"))
    lines = order_items.where("order_id IS NOT NULL").select("order_id", "product_id", F.lit(1).alias("line"))
    both = lines.unionByName(valid)

    def baskets(tasks: int) -> DataFrame:
        part = F.pmod(F.xxhash64("order_id"), F.lit(SLICES_PER_TASK * tasks)).alias("part")
        held = both.select(part, "*").repartition(tasks, "part").groupBy("part", "order_id")
        products = F.sort_array(F.collect_set("product_id")).alias("products")
        return held.agg(products, F.min("line").alias("low"), F.max("line").alias("high")).where("low = 0 AND high = 1")

    tasks = both.count() // at_once + 1
    n_pairs = F.sum(F.expr("size(products) * (size(products) - 1L) div 2"))
    n_baskets, pairs_held = baskets(tasks).agg(F.count(F.lit(1)), n_pairs).first()
    tasks = max(tasks, (pairs_held or 0) // at_once + 1)
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        baskets(tasks)
        .select("part", "products", F.posexplode("products").alias("place", "product_a"))
        .select("part", "product_a", F.explode(later).alias("product_b"))
        .groupBy("part", "product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .repartition(tasks, "product_a", "product_b")
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("baskets_together"))
    )
    held = baskets(tasks).select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(held.toDF("product_a", "baskets_a"), "product_a")
        .join(held.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            (F.col("baskets_together").cast("double") * n_baskets / by_chance).alias("lift"),
        )
    )


def revenue_by_country(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Net revenue of valid sales per month of the order date and country of the customer.

    Unknown customers and those without a country share the NULL country. Orders are
    summed per customer and month before they meet the dimension.
    """
    per_customer = (
        fct_orders.where("is_valid_sale")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    joined = per_customer.join(dim_customers.select("customer_id", "country"), "customer_id", "left")
    return joined.groupBy("month", "country").agg(F.sum("revenue").cast(MONEY).alias("net_revenue"))
