"""Monthly demand forecasts from earlier months only.

Every store and product category has a series of units sold a month.  Sales are
compared per day, as months differ in length.  Several forecasts compete: the
daily mean of the last 3, 6, 12 or 24 months and of all months so far.  For each
month the one whose totals have missed least in the months before is used, so
that the job learns how fast demand changes, and never from the month itself or
later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.operators.reports import period_of_date_id

#: Months that competing forecasts look back on; None is all.
MEMORIES: tuple[int | None, ...] = (None, 24, 12, 6, 3)
#: Months that a forecast must have been tried on before it can replace the first.
TRIED = 12


def monthly_units(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units sold by store, category and month, from the first month of
    ``dim_date`` to the one after its last, whose units are NULL; months without
    sales have 0."""
    named = dim_product.where("category_name is not null").select("product_id", "category_name")
    sold = fact.where("store_id is not null and date_id is not null").join(named, "product_id").groupBy(
        "store_id", "category_name", period_of_date_id().alias("period")).agg(F.sum("quantity").alias("units"))
    month = lambda d: F.trunc(dim_date.agg(d).scalar(), "month")
    first, last = month(F.min("date")), month(F.max("date"))
    # the calendar's length bounds the rows of a pair
    grid = sold.select("store_id", "category_name").distinct().withColumn(
        "period", F.explode(F.sequence(first, F.add_months(last, 1), F.expr("interval 1 month"))))
    units = F.when(F.col("period") <= last, F.coalesce("units", F.lit(0.0)))
    return grid.join(sold, ["store_id", "category_name", "period"], "left").withColumn("units", units)


def forecast_units(monthly: DataFrame, months: int = 13) -> DataFrame:
    """Forecasts for the last ``months`` months of :func:`monthly_units`:
    store_id, category_name, period, actual_units and forecast_units."""
    pair = Window.partitionBy("store_id", "category_name").orderBy("period")
    days = F.dayofmonth(F.last_day("period"))

    def daily_mean(memory: int | None):
        before = pair.rowsBetween(Window.unboundedPreceding if memory is None else -memory, -1)
        return F.coalesce(F.sum("units").over(before) / F.sum("_days").over(before), F.lit(0.0)) * F.col("_days")

    names = [f"_f{i}" for i in range(len(MEMORIES))]
    tried = monthly.withColumn("_days", days).withColumns({n: daily_mean(m) for n, m in zip(names, MEMORIES)})
    totals = tried.groupBy("period").agg(F.sum("units").alias("_units"), *[F.sum(n).alias(n) for n in names])
    # One row a month is left here; errors of the months before decide.
    so_far = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    missed = [F.sum(F.abs(F.col(n) - F.col("_units"))).over(so_far) for n in names]
    best = F.array_min(F.array(*[F.struct(m.alias("missed"), F.lit(i).alias("i")) for i, m in enumerate(missed)]))["i"]
    chosen = totals.select(
        "period", F.when(F.count(F.lit(1)).over(so_far) >= TRIED, best).otherwise(0).alias("_best"),
        F.row_number().over(Window.orderBy(F.desc("period"))).alias("_back")).where(F.col("_back") <= months)
    return tried.join(F.broadcast(chosen), "period").select(
        "store_id", "category_name", "period", F.col("units").alias("actual_units"),
        F.element_at(F.array(*names), F.col("_best") + 1).alias("forecast_units"))
