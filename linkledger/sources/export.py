"""The billing export: nested cost facts, flattened to the fields the jobs use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import schemas


def flatten_export(export: DataFrame) -> DataFrame:
    """One flat row per export row; a NULL ``project`` struct gives a NULL ``project_id``."""
    return export.select(
        F.col("billing_account_id").alias("sub_account_id"),
        F.col("project.id").alias("project_id"),
        F.col("invoice.month").alias("invoice_month"),
        F.col("service.description").alias("service_name"),
        "cost",
        "currency",
        "usage_start_time",
        "export_time",
    )


def scan_export(export: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Flattened export, optionally only for some invoice months.

    The month filter is on the nested ``invoice.month`` field, which Spark
    pushes into the Parquet scan.
    """
    if months is not None:
        export = export.filter(F.col("invoice.month").isin(list(months)))
    return flatten_export(export)


def ingest_export(export: DataFrame, path: str) -> None:
    """Land the flattened export as a folder partitioned by ``invoice_month``.

    Later month-bound reads of this folder prune to the months they name.
    There is no shuffle before the write: the export arrives in export-time
    order, so each scan task covers few months and writes few files, and no
    single month (which can hold a large share of all rows) is funnelled
    through one task.
    """
    flatten_export(export).write.mode("errorifexists").partitionBy("invoice_month").parquet(path)


def read_ingested(spark: SparkSession, path: str, months: Iterable[str] | None = None) -> DataFrame:
    """Read an ingested folder; a month list prunes partitions."""
    flat = spark.read.schema(schemas.FLAT_EXPORT).parquet(path)
    if months is not None:
        flat = flat.filter(F.col("invoice_month").isin(list(months)))
    return flat.select(*schemas.FLAT_EXPORT_COLUMNS)
