"""Figures for planning: customers who come back, stock that lasts, staff load,
gaps in the rate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.numeric import MONEY_TYPE
from retailmart.sources.rates import explode_rates, usable_payloads

#: Days of sales that stock is compared with.
SALES_DAYS = 90


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again so many months later:
    cohort, months_since, cohort_size, customers and share in percent."""
    month = F.trunc(F.to_date("order_date"), "month")
    active = orders.where("customer_id is not null and order_date is not null").select("customer_id", month.alias("_month")).distinct()
    since = active.withColumn("cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    months = (F.year("_month") - F.year("cohort")) * 12 + F.month("_month") - F.month("cohort")
    counts = since.groupBy("cohort", months.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # everyone is active in the first month of their cohort
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers", (100.0 * F.col("customers") / F.col("cohort_size")).alias("share"))


def rate_coverage(payloads: DataFrame) -> DataFrame:
    """Whether each month's latest usable payload gives each known currency:
    period, currency_code, payload_id and covered.  Months run from the first to
    the last fetch, those without a payload included."""
    month = lambda c: F.trunc(F.to_date(c), "month")
    usable = usable_payloads(payloads)
    rates = explode_rates(usable, "payload_id")
    codes = rates.agg(F.collect_set("currency_code")).scalar()
    latest = usable.groupBy(month("fetched_at").alias("period")).agg(F.max(F.struct("fetched_at", "payload_id")).alias("last"))
    months = payloads.agg(month(F.min("fetched_at")).alias("a"), month(F.max("fetched_at")).alias("b")).where("a is not null").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("period"))
    known = rates.select("payload_id", "currency_code", F.lit(True).alias("covered")).distinct()
    grid = months.join(latest.select("period", "last.payload_id"), "period", "left").withColumn("currency_code", F.explode(codes))
    return grid.join(known, ["payload_id", "currency_code"], "left").select(
        "period", "currency_code", "payload_id", F.coalesce("covered", F.lit(False)).alias("covered"))


def stock_cover(stocks: DataFrame, fact: DataFrame, dim_date: DataFrame, days: int = SALES_DAYS) -> DataFrame:
    """Days that each store's stock of a product lasts at the pace of the last
    ``days`` days: store_id, product_id, units_on_hand, units_sold and
    days_of_cover."""
    pair = ["store_id", "product_id"]
    last = dim_date.agg(F.max("date")).scalar()
    sold_on = F.make_date(F.floor(F.col("date_id") / 10000).cast("int"), (F.floor(F.col("date_id") / 100) % 100).cast("int"), F.col("date_id") % 100)
    sold = fact.select(*pair, "quantity", sold_on.alias("_day")).where(
        (F.col("_day") > F.date_sub(last, days)) & (F.col("_day") <= last))
    # one aggregate over both sides keeps pairs that only one of them has
    both = stocks.select(*pair, F.col("quantity").cast("long").alias("on_hand"), F.lit(None).cast("double").alias("sold")).unionByName(
        sold.select(*pair, F.lit(None).cast("long").alias("on_hand"), F.col("quantity").cast("double").alias("sold")))
    totals = both.where("store_id is not null and product_id is not null").groupBy(*pair).agg(
        F.coalesce(F.sum("on_hand"), F.lit(0)).alias("units_on_hand"), F.coalesce(F.sum("sold"), F.lit(0.0)).alias("units_sold"))
    cover = F.when(F.col("units_sold") > 0, F.greatest(F.col("units_on_hand"), F.lit(0)) / (F.col("units_sold") / days))
    return totals.withColumn("days_of_cover", cover)


def staff_load(dim_staff: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders and revenue of each staff member against the mean of their store."""
    own = fact.where("staff_id is not null").groupBy("staff_id", "order_id").agg(
        F.sum(F.col("final_price_usd").cast(MONEY_TYPE)).alias("_r")).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_r").cast("double").alias("revenue"))
    staff = dim_staff.select("staff_id", "full_name", "active", "store_id").join(own, "staff_id", "left").fillna({"orders": 0, "revenue": 0.0})
    store = Window.partitionBy("store_id")
    known = lambda c: F.when(F.col("store_id").isNotNull(), c)
    out = staff.withColumns({
        "store_staff": known(F.count(F.lit(1)).over(store)),
        "store_avg_orders": known(F.avg("orders").over(store)), "store_avg_revenue": known(F.avg("revenue").over(store)),
    })
    return out.withColumns({f"{c}_ratio": F.when(F.col(f"store_avg_{c}") != 0, F.col(c) / F.col(f"store_avg_{c}")) for c in ("orders", "revenue")})
