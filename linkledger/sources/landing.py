"""Reading landed tables with their declared schemas.

A landed folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkledger import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Batch read of one landed table under ``schema`` (no inference)."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one landed table; each micro-batch takes all new files, or ``files_per_trigger`` of them.

    A folder dataset is watched directly.  A single-file dataset is read from
    its parent folder with a file-name filter, since a file source needs a folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and not path.startswith("file:") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_accounts", schemas.ACCOUNTS)


def read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "project_billing", schemas.PROJECTS)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_state", schemas.LINKS)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_export", schemas.EXPORT)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logs", schemas.RUN_LOGS)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_rules", schemas.ALERT_RULES)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_routes", schemas.ALERT_ROUTES)
