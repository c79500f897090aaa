"""Data lake storage for job output, with one subdirectory per layer and table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from breachlake.functions.columns import ColumnOrName, explode_to_rows
from breachlake.operators.frames import union_all
from breachlake.session import create_scratch_dir
from breachlake.sources.files import exists, write_text

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
MODELS = "models"
REPORTS = "reports"
META = "meta"

# Spark CSV options for RFC 4180: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Lake:
    """Reads and writes lake tables. Every write overwrites its target, so reruns never duplicate output.

    If ``root`` is omitted, the lake uses a new scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self._written_schemas: dict[str, StructType] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        return exists(self.spark, self.path(layer, name))

    def write(
        self, df: DataFrame, layer: str, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet, and return it read back from storage."""
        path = self.path(layer, name)
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
        self._written_schemas[path] = df.schema
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.path(layer, name)
        schema = self._written_schemas.get(path)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def write_json(self, df: DataFrame, name: str) -> None:
        """Write metadata as JSON Lines, with timestamps in UTC."""
        df.write.option("timeZone", "UTC").json(
            self.path(META, name), mode="overwrite", ignoreNullFields=False
        )

    def read_json(self, name: str) -> DataFrame:
        return self.spark.read.json(self.path(META, name))

    def write_csv(self, summary: DataFrame, name: str, *order_by: ColumnOrName) -> None:
        """Write a summary report as a single sorted, human-readable CSV file. Not intended for row-level data."""
        sorted_df = summary.coalesce(1).sortWithinPartitions(*order_by)
        sorted_df.write.csv(self.path(REPORTS, name), mode="overwrite", **CSV_DIALECT)

    def read_csv(self, name: str) -> DataFrame:
        return self.spark.read.csv(
            self.path(REPORTS, name), multiLine=True, inferSchema=True, **CSV_DIALECT
        )

    def write_document(self, name: str, text: str) -> None:
        write_text(self.spark, self.path(REPORTS, name), text)


def count_rows_by_table(
    tables: Mapping[tuple[str, ...], DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Count rows in a single job, returning one row per table with its key in ``key_columns`` and its ``num_rows``."""
    union_df = union_all(
        df.select(lit(index).alias("position"))
        for index, df in enumerate(tables.values())
    )
    counts = union_df.agg(
        *(
            count_if(col("position") == index).alias(f"_{index}")
            for index in range(len(tables))
        )
    )
    return counts.select(
        explode_to_rows(
            **dict(zip(key_columns, zip(*tables))), num_rows=map(col, counts.columns)
        )
    )
