"""The warehouse model wired from raw inputs, as lazy DataFrames.

``RetailModel`` builds each stage once per instance and hands out the same
DataFrame objects, so a query that uses a stage twice has one plan for it and
Spark can reuse its shuffle output.  Any stage can instead be supplied from a
written layer (``stages``), which is how the batch jobs start each stage from
the files the previous stage wrote.  Nothing is executed here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from retailmart import settings
from retailmart.operators import enrich, mart
from retailmart.operators.quality import CleanedDataset, clean_dataset, valid_rows
from retailmart.operators.rules import CleaningRules, default_rules
from retailmart.schemas import DATASET_OF_TABLE
from retailmart.sources import rates as rate_source
from retailmart.sources.tables import POS, number_positions, read_table

# Datasets whose dimensions or enrichments keep a key's first row in input
# order; only these carry the input position.
POSITIONED_TABLES = ("shop_orders", "customers", "products", "stores", "staffs", "brands", "categories")

CLEANED_DATASETS = (
    "orders", "order_items", "customers", "products", "stores", "staffs",
    "brands", "categories", "stocks", "exchange_rates",
)

#: Rows of a task when a dataset is dealt by a key.
DEALT_ROWS = 250_000


def read_positioned(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw table, with numbered positions where first-row rules need them."""
    if table not in POSITIONED_TABLES:
        return read_table(spark, source_dir, table)
    return number_positions(read_table(spark, source_dir, table, position=True))


class RetailModel:
    """Raw datasets -> cleaned -> enriched -> star schema, all lazy.

    ``raw`` maps dataset names (orders, order_items, customers, products,
    stores, staffs, brands, categories, stocks, and either exchange_rates or
    rate_payloads) to DataFrames; rows carrying ``_pos`` keep first-row rules
    exact.  ``stages`` may supply already built stages by name: a cleaned
    dataset as ``cleaned:<dataset>``, or ``priced_items``,
    ``enriched_orders`` and ``enriched_products`` (with ``_pos``).
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame | "_LazyTable"] | None = None,
        *,
        stages: Mapping[str, DataFrame] | None = None,
        rules: Mapping[str, CleaningRules] | None = None,
        currency: str = settings.TARGET_CURRENCY,
    ) -> None:
        self._raw = dict(raw or {})
        self._stages: dict[str, DataFrame] = dict(stages or {})
        self.rules = dict(rules or default_rules())
        self.currency = currency
        self._cleaned: dict[str, CleanedDataset] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, **kw) -> "RetailModel":
        """Raw tables scanned from a folder of Parquet tables."""
        raw = {ds: _LazyTable(spark, source_dir, t) for t, ds in DATASET_OF_TABLE.items()}
        raw["rate_payloads"] = _LazyTable(spark, source_dir, "rate_payloads")
        return cls(raw, **kw)

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = build()
        return self._stages[name]

    # raw layer -----------------------------------------------------------
    def raw(self, dataset: str) -> DataFrame:
        df = self._raw[dataset]
        if isinstance(df, _LazyTable):
            df = self._raw[dataset] = df.load()
        return df

    def deal_by(self, dataset: str, key: str) -> "RetailModel":
        """Deal a raw dataset's rows by ``key`` before anything else, to tasks of
        about ``DEALT_ROWS`` rows at most.

        For queries that group and join nearly unique keys: grouping while a
        file is scanned would merge next to nothing and keep all rows of a split
        in memory, and every step by ``key`` would shuffle the rows again."""
        rows = self.raw(dataset)
        least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._raw[dataset] = rows.repartition(max(least, -(-rows.count() // DEALT_ROWS)), key)
        return self

    @property
    def current_rates(self) -> DataFrame:
        def build() -> DataFrame:
            if "exchange_rates" in self._raw:
                return self.raw("exchange_rates")
            return rate_source.current_rates(self.raw("rate_payloads"))

        return self._stage("current_rates", build)

    # cleaned layer -------------------------------------------------------
    def cleaning(self, dataset: str) -> CleanedDataset:
        if dataset not in self._cleaned:
            source = self.current_rates if dataset == "exchange_rates" else self.raw(dataset)
            self._cleaned[dataset] = clean_dataset(source, self.rules[dataset])
        return self._cleaned[dataset]

    def clean(self, dataset: str, *, position: bool = False) -> DataFrame:
        supplied = self._stages.get(f"cleaned:{dataset}")
        if supplied is not None:
            if position or POS not in supplied.columns:
                return supplied
            return supplied.drop(POS)
        return self.cleaning(dataset).rows(position=position)

    def _first_row_input(self, dataset: str) -> DataFrame:
        """Cleaned rows to keep the first of each key from."""
        if f"cleaned:{dataset}" in self._stages or POS not in self.raw(dataset).columns:
            return self.clean(dataset, position=True)
        return valid_rows(self.raw(dataset), self.rules[dataset])

    # enriched layer ------------------------------------------------------
    @property
    def priced_items(self) -> DataFrame:
        return self._stage(
            "priced_items",
            lambda: enrich.convert_prices(
                self.clean("order_items"), self.clean("exchange_rates"), self.currency
            ),
        )

    @property
    def delivery(self) -> DataFrame:
        return self._stage("delivery", lambda: enrich.delivery_metrics(self.clean("orders")))

    @property
    def enriched_orders_positioned(self) -> DataFrame:
        return self._stage(
            "enriched_orders",
            lambda: enrich.enrich_orders(
                self.clean("orders", position=True),
                self.clean("customers", position=True),
                self.clean("stores", position=True),
            ),
        )

    @property
    def enriched_orders(self) -> DataFrame:
        return self._stage(
            "enriched_orders_rows",
            lambda: self.enriched_orders_positioned.select(*enrich.ENRICHED_ORDER_COLUMNS),
        )

    @property
    def locality(self) -> DataFrame:
        return self._stage(
            "locality",
            lambda: enrich.order_locality(
                self.clean("orders"), self.clean("customers"), self.clean("stores")
            ),
        )

    @property
    def enriched_products_positioned(self) -> DataFrame:
        return self._stage(
            "enriched_products",
            lambda: enrich.enrich_products(
                self.clean("products", position=True),
                self.clean("brands", position=True),
                self.clean("categories", position=True),
            ),
        )

    @property
    def enriched_products(self) -> DataFrame:
        return self._stage(
            "enriched_products_rows",
            lambda: self.enriched_products_positioned.select(*enrich.ENRICHED_PRODUCT_COLUMNS),
        )

    # star schema ---------------------------------------------------------
    def _order_rows(self) -> DataFrame:
        """Cleaned order rows when available, else the enriched orders.

        Locality joins are left joins, so the enriched orders hold every
        cleaned order row (possibly repeated); distinct order keys and dates
        are the same either way, and the cleaned rows avoid the joins.
        """
        if "orders" in self._raw or "cleaned:orders" in self._stages:
            return self.clean("orders")
        return self.enriched_orders

    @property
    def dim_date(self) -> DataFrame:
        return self._stage("dim_date", lambda: mart.dim_date(self._order_rows()))

    @property
    def dim_customer(self) -> DataFrame:
        return self._stage("dim_customer", lambda: mart.dim_customer(self.clean("customers", position=True)))

    @property
    def dim_product(self) -> DataFrame:
        return self._stage("dim_product", lambda: mart.dim_product(self.enriched_products_positioned))

    @property
    def dim_store(self) -> DataFrame:
        return self._stage("dim_store", lambda: mart.dim_store(self.clean("stores", position=True)))

    @property
    def dim_staff(self) -> DataFrame:
        return self._stage("dim_staff", lambda: mart.dim_staff(self.clean("staffs", position=True)))

    @property
    def dim_order(self) -> DataFrame:
        def build() -> DataFrame:
            if "orders" in self._raw or "cleaned:orders" in self._stages:
                return mart.dim_order(*[self._first_row_input(d) for d in ("orders", "customers", "stores")])
            return mart.dim_order_of_enriched(self.enriched_orders_positioned)

        return self._stage("dim_order", build)

    @property
    def fact_sales(self) -> DataFrame:
        return self._stage(
            "fact_sales",
            lambda: mart.fact_sales(self.priced_items, self._order_rows(), self.currency),
        )

    def mart_tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact_sales,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "dim_staff": self.dim_staff,
            "dim_order": self.dim_order,
        }


class _LazyTable:
    """A raw table scanned on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, table: str) -> None:
        self.spark, self.source_dir, self.table = spark, source_dir, table

    def load(self) -> DataFrame:
        return read_positioned(self.spark, self.source_dir, self.table)
