"""Exchange rates from landed rate-service payloads.

A payload body is parsed once as a VARIANT, so a truncated body, an error
object or a non-numeric entry is detected per payload and per entry instead of
nulling the whole record.  Everything stays lazy: the choice of the latest
usable payload is an aggregate, and the fallback table is kept by a scalar
subquery ("no payload is usable"), so no driver-side decision is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.schemas import EXCHANGE_RATES_SCHEMA

_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is a JSON object with a non-empty
    ``conversion_rates`` object; adds ``rates`` (map of code to variant)."""
    body = F.try_parse_json("body")
    rates = F.try_variant_get(body, "$.conversion_rates", "map<string,variant>")
    return (
        payloads.select("payload_id", "fetched_at", "provider", rates.alias("rates"))
        .filter(F.col("rates").isNotNull() & (F.size("rates") > 0))
    )


def explode_rates(usable: DataFrame, *keep: str) -> DataFrame:
    """One row per numeric entry of ``rates``: ``currency_code`` exactly as
    written and ``rate_to_usd`` as a double.  Null or non-numeric entries are
    left out."""
    entries = usable.select(*keep, F.explode("rates").alias("currency_code", "_v"))
    return entries.filter(F.schema_of_variant("_v").rlike(_NUMERIC_VARIANT)).select(
        *keep,
        "currency_code",
        F.variant_get("_v", "$", "double").alias("rate_to_usd"),
    )


def rate_history(payloads: DataFrame) -> DataFrame:
    """Every usable payload's rates: payload_id, fetched_at, provider,
    currency_code, rate_to_usd."""
    return explode_rates(usable_payloads(payloads), "payload_id", "fetched_at", "provider")


def fallback_rates(spark: SparkSession, rates=settings.FALLBACK_RATES) -> DataFrame:
    """The fixed fallback table, payload_id NULL."""
    return spark.createDataFrame(
        [(code, float(rate), None) for code, rate in rates], EXCHANGE_RATES_SCHEMA
    )


def latest_payload(payloads: DataFrame) -> DataFrame:
    """The usable payload with the latest fetched_at (ties: larger payload_id),
    as zero or one row with payload_id, provider and rates."""
    usable = usable_payloads(payloads)
    latest = usable.agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("_k")
    ).select(F.col("_k.payload_id").alias("payload_id"))
    return usable.join(latest, "payload_id", "left_semi")


def current_rates(payloads: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """The current exchange-rate table: currency_code, rate_to_usd, payload_id
    from the latest usable payload, or the whole fallback table when no
    payload is usable.  Single missing codes are never filled."""
    spark = payloads.sparkSession
    fallback = fallback_rates(spark) if fallback is None else fallback
    chosen = latest_payload(payloads)
    live = explode_rates(chosen, "payload_id").select(
        "currency_code", "rate_to_usd", "payload_id"
    )
    usable_count = chosen.agg(F.count(F.lit(1))).scalar()
    return live.unionByName(fallback.filter(usable_count == F.lit(0)))


def rates_source_label(payloads: DataFrame) -> DataFrame:
    """One row naming where the current rates came from: the chosen payload's
    provider, or 'fallback'."""
    chosen = latest_payload(payloads).select("provider")
    return chosen.agg(
        F.coalesce(F.max("provider"), F.lit(settings.FALLBACK_SOURCE_LABEL)).alias("data_source")
    )


def target_rate(rates: DataFrame, currency: str = settings.TARGET_CURRENCY) -> DataFrame:
    """One row, one column ``rate``: the target currency's rate, 1.0 when the
    table has no such code."""
    return rates.filter(F.col("currency_code") == F.lit(currency)).agg(
        F.coalesce(F.max("rate_to_usd"), F.lit(1.0)).alias("rate")
    )
