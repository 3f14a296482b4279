"""Business reports over the star schema and the enriched orders.

Revenue is always the exact two-decimal sum of ``final_price_usd``.  Reports
that need product, customer or store attributes first aggregate the fact
table by the key (partial aggregation collapses hot keys such as a
best-selling product before any shuffle) and only then join the one-row-per-
key aggregate to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.functions.numeric import exact_money_sum
from retailmart.operators.ranking import rank_rows, top_k

MONEY = "decimal(18,2)"


def _money(c: str) -> Column:
    return F.col(c).cast(MONEY)


def period_of_date_id(c: str = "date_id") -> Column:
    d = F.col(c)
    return F.make_date(F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), F.lit(1))


def _period_of_ts(c: str) -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per first-of-month period of the order date, all statuses."""
    return (
        fact.filter(F.col("date_id").isNotNull())
        .groupBy(period_of_date_id().alias("period"))
        .agg(exact_money_sum("final_price_usd").alias("revenue"))
        .orderBy("period")
    )


def monthly_revenue_local_currency(fact: DataFrame, currency: str = settings.TARGET_CURRENCY) -> DataFrame:
    return (
        fact.filter(F.col("date_id").isNotNull())
        .groupBy(period_of_date_id().alias("period"))
        .agg(
            exact_money_sum("final_price_usd").alias("revenue_usd"),
            exact_money_sum(f"final_price_{currency}").alias(f"revenue_{currency.lower()}"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("period")
    )


def yearly_revenue(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("date_id").isNotNull())
        .groupBy(F.floor(F.col("date_id") / 10000).cast("int").alias("year"))
        .agg(exact_money_sum("final_price_usd").alias("revenue"))
        .orderBy("year")
    )


def yearly_revenue_growth(yearly: DataFrame) -> DataFrame:
    """Each year's revenue against the previous calendar year (not the
    previous row: a gap year leaves the next year without growth).

    The input has one row per year, so the ordered window over all of it
    holds a handful of rows; the yearly aggregate is computed once.
    """
    w = Window.orderBy("year")
    prev_year, prev_rev = F.lag("year").over(w), F.lag("revenue").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_rev)
    out = yearly.select("year", "revenue", previous.alias("previous_revenue"))
    growth = F.when(
        F.col("previous_revenue") != 0,
        F.lit(100.0) * (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue"),
    )
    return out.withColumn("growth_pct", growth).orderBy("year")


def _revenue_by_product(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(_money("final_price_usd")).alias("_rev"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _sum_to_double(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).cast("double")


def product_name_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per product name (ids sharing a name merged)."""
    named = _revenue_by_product(fact).join(
        dim_product.filter(F.col("product_name").isNotNull()).select("product_id", "product_name"),
        "product_id",
    )
    return named.groupBy("product_name").agg(_sum_to_double("_rev").alias("revenue"))


def _revenue_order() -> list[Column]:
    return [F.col("revenue").desc(), F.col("product_name").asc()]


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(product_name_revenue(fact, dim_product), _revenue_order(), k)
    return ranked.select("rank", "product_name", "revenue").orderBy("rank")


def product_revenue_ranking(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    ranked = rank_rows(product_name_revenue(fact, dim_product), _revenue_order())
    return ranked.select("rank", "product_name", "revenue")


def category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    cats = dim_product.filter(F.col("category_name").isNotNull()).select("product_id", "category_name")
    return (
        _revenue_by_product(fact).join(cats, "product_id")
        .groupBy("category_name").agg(_sum_to_double("_rev").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "category_name")
    )


def brand_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    brands = dim_product.filter(F.col("brand_name").isNotNull()).select("product_id", "brand_name")
    return (
        _revenue_by_product(fact).join(brands, "product_id")
        .groupBy("brand_name").agg(
            _sum_to_double("_rev").alias("revenue"),
            F.sum("_units").alias("units"),
            F.sum("_lines").cast("long").alias("lines"),
        )
        .orderBy(F.col("revenue").desc(), "brand_name")
    )


def discount_vs_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per (product, category): unweighted mean discount x 100 and revenue,
    over fact rows with a discount, a final price and a category."""
    per_product = (
        fact.filter(
            F.col("discount").isNotNull() & F.col("final_price_usd").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .groupBy("product_id")
        .agg(F.avg("discount").alias("_disc"), F.sum(_money("final_price_usd")).alias("_rev"))
    )
    cats = dim_product.filter(F.col("category_name").isNotNull()).select("product_id", "category_name")
    return per_product.join(cats, "product_id").select(
        "product_id", "category_name",
        (F.col("_disc") * F.lit(100.0)).alias("avg_discount_pct"),
        F.col("_rev").cast("double").alias("total_revenue"),
    )


def discount_revenue_correlation(discount_revenue: DataFrame) -> DataFrame:
    x, y = F.col("avg_discount_pct"), F.col("total_revenue")
    stats = discount_revenue.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("pairs", F.when(ok, F.col("_r")).alias("correlation"))


def status_distribution(dim_order: DataFrame) -> DataFrame:
    """Orders per status label and each label's share in percent.  The share
    is taken over the aggregated rows (one per label), so the window holds a
    handful of rows and the dimension is read once."""
    counts = dim_order.groupBy("order_status_label").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "order_status_label", "orders", (F.lit(100.0) * F.col("orders") / total).alias("share_pct")
    ).orderBy(F.col("orders").desc(), "order_status_label")


def delivery_by_store(enriched_orders: DataFrame, dim_order: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Late / not shipped / on-time counts per store name, counting every
    enriched order row with its order's dimension status."""
    # one shuffle by order serves both the counts and the join
    rows = enriched_orders.select("order_id", "store_id").repartition("order_id")
    per_order = rows.groupBy("order_id", "store_id").agg(F.count(F.lit(1)).alias("_n"))
    status = dim_order.select("order_id", "delivery_status").filter(F.col("delivery_status").isNotNull())
    per_store = per_order.join(status, "order_id").groupBy("store_id", "delivery_status").agg(
        F.sum("_n").alias("_n")
    )
    return _delivery_counts(per_store, dim_store)


def delivery_by_store_from_positions(enriched_orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """The same report as :func:`delivery_by_store`, from enriched orders that
    carry ``_pos``, in one pass over them.

    Rows are counted per (order, store) together with the status of the
    group's first row; a window over each order (a few rows) then picks the
    order's first-row status, which is what the order dimension keeps.
    """
    per = enriched_orders.groupBy("order_id", "store_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("delivery_status", "_pos").alias("_st"),
        F.min("_pos").alias("_p"),
    )
    status = F.min_by("_st", "_p").over(Window.partitionBy("order_id"))
    per_order = per.withColumn("delivery_status", status).filter(F.col("delivery_status").isNotNull())
    per_store = per_order.groupBy("store_id", "delivery_status").agg(F.sum("_n").alias("_n"))
    return _delivery_counts(per_store, dim_store)


def _delivery_counts(per_store: DataFrame, dim_store: DataFrame) -> DataFrame:
    names = dim_store.select("store_id", "store_name").filter(F.col("store_name").isNotNull())
    s = F.col("delivery_status")

    def count_of(label: str) -> Column:
        return F.coalesce(F.sum(F.when(s == label, F.col("_n"))), F.lit(0)).cast("long")

    return (
        per_store.join(names, "store_id")
        .groupBy("store_name")
        .agg(
            count_of("Late").alias("late"),
            count_of("Not Shipped").alias("not_shipped"),
            count_of("On-Time").alias("on_time"),
        )
        .orderBy("store_name")
    )


def top_customer_states(dim_customer: DataFrame, k: int = 12) -> DataFrame:
    counts = (
        dim_customer.filter(F.col("state").isNotNull())
        .groupBy(F.upper("state").alias("state"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    ranked = top_k(counts, [F.col("customers").desc(), F.col("state").asc()], k)
    return ranked.select("rank", "state", "customers").orderBy("rank")


def late_delivery_rate(delivery: DataFrame) -> DataFrame:
    stats = delivery.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("is_late_delivery"), True)).alias("late_orders"),
    )
    return stats.select("orders", "late_orders", _pct(F.col("late_orders"), F.col("orders")).alias("late_pct"))


def local_customer_rate(locality: DataFrame) -> DataFrame:
    stats = locality.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_local_customer"), True)).alias("local_rows"),
    )
    return stats.select("rows", "local_rows", _pct(F.col("local_rows"), F.col("rows")).alias("local_pct"))


def monthly_late_rate_by_store(delivery: DataFrame) -> DataFrame:
    return (
        delivery.groupBy("store_id", _period_of_ts("order_date").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("is_late_delivery"), True)).alias("late_orders"),
        )
        .withColumn("late_pct", _pct(F.col("late_orders"), F.col("orders")))
        .orderBy("store_id", "period")
    )


def store_latency_stats(delivery: DataFrame) -> DataFrame:
    return (
        delivery.filter(F.col("latency_days").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.avg("latency_days").alias("avg_latency_days"),
            F.min("latency_days").alias("min_latency_days"),
            F.max("latency_days").alias("max_latency_days"),
        )
        .orderBy("store_id")
    )


def staff_revenue(fact: DataFrame, dim_staff: DataFrame) -> DataFrame:
    per_staff = fact.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        exact_money_sum("final_price_usd").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    staff = dim_staff.select("staff_id", "full_name", "store_id")
    return per_staff.join(staff, "staff_id", "left").select(
        "staff_id", "full_name", "store_id", "revenue", "orders"
    ).orderBy("staff_id")


def store_monthly_revenue(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("store_id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("store_id", period_of_date_id().alias("period"))
        .agg(
            exact_money_sum("final_price_usd").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("store_id", "period")
    )


def customer_revenue_top(fact: DataFrame, dim_customer: DataFrame, k: int = 100) -> DataFrame:
    per_customer = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_money_sum("final_price_usd").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = top_k(per_customer, [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    names = dim_customer.select("customer_id", "full_name")
    return (
        top.join(names, "customer_id", "left")
        .select("rank", "customer_id", "full_name", "revenue", "orders")
        .orderBy("rank")
    )


def store_stock_value(stocks: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units on hand and their list-price value per store.

    Stock rows are first summed per (store, product), so a product stocked in
    very many rows becomes one row per store before it meets the product
    dimension; value = price x summed units is exact in decimal arithmetic.
    """
    pairs = stocks.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_units"))
    prices = dim_product.select("product_id", F.col("list_price").cast("decimal(24,6)").alias("_price"))
    valued = pairs.join(prices, "product_id", "left").withColumn(
        "_value", F.col("_units").cast("decimal(24,0)") * F.col("_price")
    )
    per_store = valued.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("stock_value"),
    )
    names = dim_store.select("store_id", "store_name")
    return per_store.join(names, "store_id", "left").select(
        "store_id", "store_name", "products", "units", "stock_value"
    ).orderBy("store_id")


def stock_out_products(dim_product: DataFrame, stocks: DataFrame, fact: DataFrame) -> DataFrame:
    stock = stocks.groupBy("product_id").agg(F.sum("quantity").alias("_stock"))
    sold = fact.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("_sold")
    )
    return (
        dim_product.select("product_id", "product_name")
        .join(stock, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id", "product_name",
            F.coalesce(F.col("_stock"), F.lit(0)).cast("long").alias("stock_units"),
            F.coalesce(F.col("_sold"), F.lit(0.0)).cast("double").alias("units_sold"),
        )
        .filter(F.col("stock_units") <= 0)
        .orderBy("product_id")
    )


def fact_orphan_audit(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null and dangling foreign keys of the fact table with the revenue they
    carry.  ``dims`` maps a fact column to (dimension, its key column).

    One pass over the fact: each row becomes one (foreign key, value) pair
    per key column, the pairs are aggregated per value (partial aggregation
    first), and the aggregate meets the union of all dimension keys in a
    single join on (foreign key, value).
    """
    spark = fact.sparkSession
    fks = list(dims)
    pairs = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).cast("long").alias("k")) for fk in fks])
        ).alias("_p"),
        _money("final_price_usd").alias("_rev"),
    ).select("_p.fk", "_p.k", "_rev")
    per_key = pairs.groupBy("fk", "k").agg(F.count(F.lit(1)).alias("_n"), F.sum("_rev").alias("_rev"))
    known = None
    for fk, (dim, key) in dims.items():
        keys = dim.select(F.lit(fk).alias("fk"), F.col(key).cast("long").alias("k")).distinct()
        known = keys if known is None else known.unionByName(keys)
    flagged = per_key.join(known.withColumn("_known", F.lit(True)), ["fk", "k"], "left")
    is_null = F.col("k").isNull()
    orphan = F.col("k").isNotNull() & F.col("_known").isNull()
    totals = flagged.groupBy("fk").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(is_null, F.col("_n"))).alias("_nulls"),
        F.sum(F.when(orphan, F.col("_n"))).alias("_orphans"),
        F.sum(F.when(is_null | orphan, F.col("_rev"))).alias("_orev"),
    )
    # every foreign key gets a row, also when the fact table is empty
    names = spark.createDataFrame([(fk,) for fk in fks], "fk string")
    return names.join(totals, "fk", "left").select(
        F.col("fk").alias("foreign_key"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.col("_orphans"), F.lit(0)).cast("long").alias("orphan_keys"),
        F.coalesce(F.col("_orev"), F.lit(0).cast(MONEY)).cast("double").alias("orphan_revenue"),
    )


def conflicting_customer_keys(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer ids with at least two distinct cleaned rows (nulls equal), and
    the cleaned orders their fan-out touches."""
    cols = [c for c in customers.columns if not c.startswith("_")]
    distinct_rows = customers.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_customer = distinct_rows.groupBy("customer_id").agg(
        F.sum("_n").cast("long").alias("cleaned_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("state").alias("distinct_states"),
    ).filter(F.col("distinct_rows") >= 2)
    order_counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return per_customer.join(order_counts, "customer_id", "left").select(
        "customer_id", "cleaned_rows", "distinct_rows", "distinct_states",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    ).orderBy("customer_id")


def approx_monthly_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++
    sketches that merge across partitions (relative error ``rsd``)."""
    return (
        fact.filter(F.col("date_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(period_of_date_id().alias("period"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"),
        )
        .orderBy("period")
    )


def approx_product_buyers(fact: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct buyers per product, estimated with mergeable sketches: a
    product holding a large share of all lines costs one sketch per task, and
    the sketch of a product with few buyers stays small.  The standard error is
    below 1% with 2^14 registers."""
    return (
        fact.filter(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).cast("double").alias("buyers"),
        )
        .orderBy("product_id")
    )


def approx_latency_quantiles(delivery: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile latency per store from mergeable
    quantile summaries (rank error at most 1/accuracy of the rows)."""
    q = F.percentile_approx("latency_days", [0.5, 0.9, 0.99], accuracy)
    return (
        delivery.filter(F.col("latency_days").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("shipped_orders"), q.alias("_q"))
        .select(
            "store_id", "shipped_orders",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
        .orderBy("store_id")
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per order year: customers with a cleaned order, those with at least
    two distinct orders, and the repeat share in percent."""
    per = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        per.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_customers"),
        )
        .withColumn("repeat_pct", _pct(F.col("repeat_customers"), F.col("customers")))
        .orderBy("year")
    )


# Order-value bands in US dollars: lower bound inclusive, upper exclusive.
ORDER_VALUE_BANDS = ((0.0, 100.0), (100.0, 500.0), (500.0, 1000.0), (1000.0, 5000.0), (5000.0, None))


def order_value_bands(fact: DataFrame, bands=ORDER_VALUE_BANDS) -> DataFrame:
    """Per month and order-value band: orders and their revenue.  An order's
    value is the exact sum of its fact lines; orders without a date are left
    out."""
    per_order = (
        fact.filter(F.col("date_id").isNotNull())
        .groupBy("order_id", period_of_date_id().alias("period"))
        .agg(F.sum(_money("final_price_usd")).alias("_value"))
    )
    v = F.col("_value")
    band = None
    for lo, hi in bands:
        label = f"{lo:g}+" if hi is None else f"{lo:g}-{hi:g}"
        cond = (v >= lo) if hi is None else ((v >= lo) & (v < hi))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        per_order.withColumn("band", band.otherwise(F.lit("negative")))
        .groupBy("period", "band")
        .agg(F.count(F.lit(1)).alias("orders"), _sum_to_double("_value").alias("revenue"))
        .orderBy("period", "band")
    )
