"""Storage locations and catalog names of the silver and gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stack import union_with_label
from starmart.operators.star import Dimensions
from starmart.plans.dimensions import LINEAGE, NAME_TIMESTAMPS_VERSION
from starmart.plans.facts import with_fact_period
from starmart.schema import (
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_TABLE,
    KEY_RANGE,
    PERIOD,
    Dimension,
)
from starmart.session import get_observed_metrics, run_concurrently
from starmart.sources import catalog, files
from starmart.sources.layout import repartition_for_write
from starmart.sources.plain_folder import PlainFolder
from starmart.sources.schemas import (
    SchemaError,
    require_columns,
    normalize_column_names,
)
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import VersionedTable

# Fact metadata key: the maximum surrogate keys among imported rows.
INHERITED_KEYS = "inherited_keys"


@dataclass(frozen=True)
class Warehouse:
    """Silver and gold storage locations, each with a catalog schema and one folder per table."""

    spark: SparkSession
    silver: str
    gold: str
    silver_schema: str = "silver"
    gold_schema: str = "gold"

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Return an empty scratch warehouse for testing a load without affecting real tables."""
        root = scratch_path(spark, "warehouse")
        suffix = uuid4().hex[:12]
        return cls(
            spark,
            f"{root}/silver",
            f"{root}/gold",
            f"silver_{suffix}",
            f"gold_{suffix}",
        )

    def silver_table(
        self, table_name: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return a silver table. Silver tables are read by path and have no catalog name."""
        return VersionedTable(
            self.spark, f"{self.silver}/{table_name}", partition_by=partition_by
        )

    def gold_table(
        self,
        table_name: str,
        partition_by: str | None = None,
        visible_columns: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a gold table with a catalog name in the gold schema."""
        qualified_name = f"{self.gold_schema}.{table_name}"
        root = f"{self.gold}/{table_name}"
        return VersionedTable(
            self.spark,
            root,
            name=qualified_name,
            partition_by=partition_by,
            shown=visible_columns,
        )

    @property
    def sales(self) -> PlainFolder:
        """Silver sales at ``<silver>/sales``: every raw row, plus model category and unit price."""
        return PlainFolder(self.spark, f"{self.silver}/sales")

    @property
    def held_sales(self) -> VersionedTable:
        """Sales waiting for a late-arriving dimension member."""
        return self.silver_table("held_sales")

    @property
    def fact(self) -> VersionedTable:
        """The fact table, partitioned by sale quarter. The catalog hides the partition column."""
        return self.gold_table(FACT_TABLE, PERIOD, FACT_COLUMNS)

    @property
    def run_log(self) -> VersionedTable:
        """The log of changes made by each run of the end-to-end job."""
        return VersionedTable(self.spark, f"{self.gold}/run_log")

    def dimension(self, dimension: Dimension) -> VersionedTable:
        return self.gold_table(dimension.table, KEY_RANGE)

    def star_tables(self) -> dict[str, VersionedTable]:
        """Return the four dimension tables and the fact table, keyed by table name."""
        dimensions = {
            dimension.table: self.dimension(dimension) for dimension in DIMENSIONS
        }
        return {**dimensions, FACT_TABLE: self.fact}

    def read_dimensions(self) -> Dimensions:
        """Read the current version of all four dimensions."""
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def create_schemas(self) -> None:
        """Create the silver and gold schemas if they do not exist."""
        # Each schema has a separate location, so dropping it does not delete the tables' files.
        locations = {
            self.silver_schema: f"{self.silver}/_schema",
            self.gold_schema: f"{self.gold}/_schema",
            catalog.backing_schema_name(self.gold_schema): f"{self.gold}/_files_schema",
        }
        for name, location in locations.items():
            catalog.create_schema(
                self.spark, name, files.qualify_path(self.spark, location)
            )

    def set_up(self) -> dict[str, bool]:
        """Create missing schemas and register the star tables found in the gold location.

        A plain Parquet folder written by another job is imported as its table's first version,
        preserving all rows and keys. This is idempotent and can rebuild a lost catalog. Returns
        whether each star table was already registered.
        """

        def register(table: VersionedTable) -> bool:
            was_registered = self.spark.catalog.tableExists(table.name)
            if table.exists():
                table.register()
            return was_registered

        self.create_schemas()
        tables = self.star_tables()
        self._take_over_plain_folders(tables)
        was_registered = run_concurrently(
            self.spark, (partial(register, table) for table in tables.values())
        )
        return dict(zip(tables, was_registered))

    def copy_in(self, dimensions: Dimensions, fact: DataFrame | None = None) -> None:
        """Copy existing star tables into the gold location unchanged; ``set_up`` registers them.

        Partitioning the fact by period requires the date dimension, which must be passed in or
        already exist.
        """
        if (
            fact is not None
            and DATE not in dimensions
            and not self.dimension(DATE).exists()
        ):
            raise SchemaError(f"{FACT_TABLE} cannot be taken over without {DATE.table}")

        def copy_dimension(dimension: Dimension) -> None:
            dimension_df = dimensions[dimension].select(*dimension.columns)
            metadata = {NAME_TIMESTAMPS_VERSION: None, LINEAGE: uuid4().hex}
            self.dimension(dimension).unnamed().replace(dimension_df, metadata)

        def copy_fact() -> None:
            dates = (
                dimensions[DATE] if DATE in dimensions else self.dimension(DATE).read()
            )
            target = self.fact.unnamed()
            observation = Observation()
            max_key_exprs = (
                F.greatest(F.max(key), F.lit(0)).alias(key) for key in FACT_KEYS
            )
            partitioned_df = repartition_for_write(
                with_fact_period(fact, dates), PERIOD
            )
            staged = target.stage(
                partitioned_df.observe(observation, *max_key_exprs), gather=False
            )
            target.publish(
                staged,
                replacing=None,
                notes={INHERITED_KEYS: get_observed_metrics(observation)},
            )

        copy_tasks = [partial(copy_dimension, dimension) for dimension in dimensions]
        run_concurrently(
            self.spark, copy_tasks if fact is None else [copy_fact, *copy_tasks]
        )

    def _take_over_plain_folders(self, tables: dict[str, VersionedTable]) -> None:
        def read_unversioned(
            table_name: str, columns: Sequence[str]
        ) -> DataFrame | None:
            df = tables[table_name].read_foreign()
            if df is not None:
                df = normalize_column_names(df, columns)
                require_columns(df.schema, columns, tables[table_name].root)
            return df

        unversioned_dfs = {
            dim: read_unversioned(dim.table, dim.columns) for dim in DIMENSIONS
        }
        dimensions = {
            dimension: df for dimension, df in unversioned_dfs.items() if df is not None
        }
        self.copy_in(dimensions, read_unversioned(FACT_TABLE, FACT_COLUMNS))

    def inventory(self) -> DataFrame:
        """Return each star table's row count and maximum surrogate key, read via the catalog."""
        max_key_exprs = {
            **{
                dimension.table: f"coalesce(max({dimension.key}), 0)"
                for dimension in DIMENSIONS
            },
            FACT_TABLE: "CAST(NULL AS bigint)",
        }
        return union_with_label(
            "table_name",
            {
                table_name: self.spark.table(
                    f"{self.gold_schema}.{table_name}"
                ).selectExpr("count(*) AS row_count", f"{max_key_expr} AS max_key")
                for table_name, max_key_expr in max_key_exprs.items()
            },
        )
