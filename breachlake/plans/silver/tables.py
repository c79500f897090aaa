"""Build and write the Silver layer: three cleaned tables, the joined master table, and the ML table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from breachlake.datasets import (
    AUDIT_COLUMNS,
    EXTRACTS,
    FINANCIAL,
    INCIDENTS,
    KEY,
    LEAKAGE_CATALOG,
    MARKET,
    ROW_ORDER,
    Dataset,
)
from breachlake.operators.joins import JOIN_KEY_COLUMNS
from breachlake.operators.quantiles import compute_medians
from breachlake.plans.silver.cleaning import (
    clean_financial,
    clean_incidents,
    clean_market,
    deduplicate_extract,
)
from breachlake.plans.silver.conventions import (
    RESTRICTED_CONVENTIONS,
    STANDARD_CONVENTIONS,
    Conventions,
)
from breachlake.plans.silver.label import IMPACT_MEASURES, ImpactLabel
from breachlake.plans.silver.leakage import (
    judge_columns,
    known_leak_catalog,
    without_leaks,
)
from breachlake.plans.silver.views import with_financial, with_market
from breachlake.session import cached, run_in_parallel
from breachlake.sources.lake import BRONZE, SILVER, Lake
from breachlake.sources.tables import read_table

MASTER = "silver_master"
ML_TABLE = "silver_master_ml"
BLANK_IDS = "silver_master_ml_blank_ids"
LEAKAGE_CHECKLIST = "anti_leakage_checklist"

# Reads a dataset's raw rows from a source directory or the Bronze layer.
RawReader = Callable[[Dataset], DataFrame]


def silver_incidents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row per incident, with derived features and the high-impact label."""
    return write_silver_tables(
        Lake(spark, output_dir), partial(read_table, spark, source_dir), [INCIDENTS]
    )[0]


def silver_financial(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row of costs per incident id, with the insured share and the ransom flag."""
    return write_silver_tables(
        Lake(spark, output_dir), partial(read_table, spark, source_dir), [FINANCIAL]
    )[0]


def silver_market(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row of market data per incident id, with the sharp-drop flag and the volatility change."""
    return write_silver_tables(
        Lake(spark, output_dir), partial(read_table, spark, source_dir), [MARKET]
    )[0]


def silver_master(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table: Silver incidents left-joined to their financial and market data."""
    return Lake(spark, output_dir).write(
        build_master_table(partial(read_table, spark, source_dir)), SILVER, MASTER
    )


def restricted_silver_master(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table using ``RESTRICTED_CONVENTIONS``, excluding columns finalized when a case closes."""
    master = build_master_table(
        partial(read_table, spark, source_dir), RESTRICTED_CONVENTIONS
    )
    return Lake(spark, output_dir).write(master, SILVER, f"{MASTER}_restricted")


def silver_ml_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ML table: the master table without leakage columns (post-incident data and label inputs)."""
    read_raw = partial(read_table, spark, source_dir)
    return write_ml_table(
        Lake(spark, output_dir), build_master_table(read_raw), read_raw
    )


def leakage_column_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit master columns against the leakage catalog in ``source_dir``, and write those that pass as the ML table."""
    lake = Lake(spark, output_dir)
    catalog = read_table(spark, source_dir, LEAKAGE_CATALOG)
    read_raw = partial(read_table, spark, source_dir)
    master = build_master_table(read_raw)
    audit = judge_columns(master.columns, catalog)
    leakage_columns = [row.column_name for row in audit.where(~audit.kept).collect()]
    write_ml_table_with_checklist(
        lake, master.drop(*leakage_columns), catalog, read_raw
    )
    return audit


def build_silver(
    lake: Lake, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Build the Silver layer from the lake's Bronze tables, and return the ML table."""
    return write_silver_layer(
        lake, lambda dataset: lake.read(BRONZE, dataset.name), conventions
    )


def write_silver_layer(
    lake: Lake, read_raw: RawReader, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Write the three Silver tables, the master table and the ML table, and return the ML table."""
    with stored_master(lake, read_raw, conventions):
        master = lake.read(SILVER, MASTER)
    return write_ml_table(lake, master, read_raw)


@contextmanager
def stored_master(
    lake: Lake,
    read_raw: RawReader,
    conventions: Conventions = STANDARD_CONVENTIONS,
    first_incidents: DataFrame | None = None,
) -> Iterator[list[DataFrame]]:
    """Write the three Silver tables and the master table, and yield the three, cached until the context exits.

    Each table is shuffled once. Caching preserves that partitioning for both its write and later joins.
    Pass an existing ``deduplicate_extract`` result as ``first_incidents`` to skip the shuffle for incidents.
    """

    def build_table(dataset: Dataset) -> DataFrame:
        return build_silver_rows(
            read_raw,
            dataset,
            conventions,
            first_incidents if dataset is INCIDENTS else None,
        )

    with ExitStack() as stack:
        silver_dfs = run_in_parallel(
            lake.spark, *(partial(build_table, dataset) for dataset in EXTRACTS)
        )
        tables = {
            dataset.name: stack.enter_context(cached(df))
            for dataset, df in zip(EXTRACTS, silver_dfs)
        }
        writes = (
            partial(lake.write, df.drop(*JOIN_KEY_COLUMNS), SILVER, name)
            for name, df in tables.items()
        )
        run_in_parallel(lake.spark, *writes)
        lake.write(_join_silver_tables(*tables.values()), SILVER, MASTER)
        yield list(tables.values())


def write_silver_tables(
    lake: Lake,
    read_raw: RawReader,
    datasets: Sequence[Dataset],
    conventions: Conventions = STANDARD_CONVENTIONS,
) -> list[DataFrame]:
    """Overwrite the Silver table for each dataset, and return the tables read back from storage."""

    def write_table(dataset: Dataset) -> DataFrame:
        return lake.write(
            build_silver_rows(read_raw, dataset, conventions).drop(*JOIN_KEY_COLUMNS),
            SILVER,
            dataset.name,
        )

    return run_in_parallel(
        lake.spark, *(partial(write_table, dataset) for dataset in datasets)
    )


def build_master_table(
    read_raw: RawReader, conventions: Conventions = STANDARD_CONVENTIONS
) -> DataFrame:
    """Build and join the three Silver tables directly from raw rows.

    Deduplication and the join share one shuffle of full rows. Fitting the label shuffles its two measures beforehand.
    """
    return _join_silver_tables(
        *(build_silver_rows(read_raw, dataset, conventions) for dataset in EXTRACTS)
    )


def write_ml_table(lake: Lake, master: DataFrame, read_raw: RawReader) -> DataFrame:
    return write_ml_table_with_checklist(
        lake, without_leaks(master), known_leak_catalog(lake.spark), read_raw
    )


def read_blank_id_positions(lake: Lake) -> dict[str | None, int]:
    """Return the ``row_no`` of the ML table's null id and empty id, which hash to the same value in the split."""
    return (
        dict(lake.read(SILVER, BLANK_IDS).collect())
        if lake.has(SILVER, BLANK_IDS)
        else {}
    )


def write_ml_table_with_checklist(
    lake: Lake, ml_table: DataFrame, catalog: DataFrame, read_raw: RawReader
) -> DataFrame:
    blank_id_rows = read_raw(INCIDENTS).where(isnull(KEY) | (col(KEY) == ""))
    written_df, *_ = run_in_parallel(
        lake.spark,
        lambda: lake.write(ml_table, SILVER, ML_TABLE),
        lambda: lake.write(
            blank_id_rows.groupBy(KEY).agg(F.min(ROW_ORDER).alias(ROW_ORDER)),
            SILVER,
            BLANK_IDS,
        ),
        lambda: lake.write_csv(catalog, LEAKAGE_CHECKLIST, "entry_no"),
    )
    return written_df


def build_keyed_master(
    incidents: DataFrame, financial: DataFrame, market: DataFrame
) -> DataFrame:
    """Join the three ``build_silver_rows`` outputs into the master table, keeping the join key columns."""
    return with_market(with_financial(incidents, financial), market)


def _join_silver_tables(
    incidents: DataFrame, financial: DataFrame, market: DataFrame
) -> DataFrame:
    return build_keyed_master(incidents, financial, market).drop(*JOIN_KEY_COLUMNS)


def build_silver_rows(
    read_raw: RawReader,
    dataset: Dataset,
    conventions: Conventions = STANDARD_CONVENTIONS,
    first: DataFrame | None = None,
) -> DataFrame:
    """Build a dataset's Silver rows, including the join key columns and excluding the Bronze audit columns.

    Pass the dataset's ``deduplicate_extract`` result as ``first`` if it is already available.
    """
    raw_df, declared_columns = read_raw(dataset), [ROW_ORDER, *dataset.columns]
    undeclared_columns = [
        name
        for name in raw_df.columns
        if name not in (*declared_columns, *AUDIT_COLUMNS)
    ]
    raw_df = raw_df.select(
        declared_columns + undeclared_columns
        if conventions.keep_undeclared
        else declared_columns
    )
    deduplicated_df = (deduplicate_extract(raw_df) if first is None else first).drop(
        ROW_ORDER
    )
    if dataset is FINANCIAL:
        return clean_financial(deduplicated_df, conventions).drop(
            *conventions.financial.withheld
        )
    if dataset is MARKET:
        return clean_market(deduplicated_df, conventions).drop(
            *conventions.market.withheld
        )
    label = ImpactLabel.fit(deduplicated_df, compute_medians(raw_df, IMPACT_MEASURES))
    return label.apply(clean_incidents(deduplicated_df, conventions)).drop(
        *conventions.incidents.withheld
    )
