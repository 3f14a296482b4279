"""retailmart: a retail sales warehouse built as lazy Spark DataFrame jobs.

Raw order-database exports, lake files and landed exchange-rate payloads are
extracted, cleaned by declarative quality rules (every dropped row accounted
for), enriched with prices, delivery metrics and locality, modelled as a sales
star schema and summarised in business reports.  Every stage is a function from
DataFrames to DataFrames, so Catalyst sees the whole plan.
"""

__all__ = ["settings", "schemas"]
