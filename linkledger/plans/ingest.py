"""Landing jobs: the flattened export by month, month-bound scans, and the listing CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger import schemas
from linkledger.plans import sql_fragments as sqlf
from linkledger.plans.daily import snapshot_status
from linkledger.sources import landing
from linkledger.sources.csv_export import export_snapshot_csv, read_snapshot_csv
from linkledger.sources.export import ingest_export, read_ingested, scan_export
from linkledger.sources.workspace import new_work_dir


def export_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the export flattened, partitioned by invoice month; returns the landed rows."""
    path = path or new_work_dir(spark, "export")
    ingest_export(landing.read_export(spark, data_dir), path)
    return read_ingested(spark, path)


def export_scan_months(spark: SparkSession, data_dir: str, months: tuple[str, ...] = ("202608", "202609")) -> DataFrame:
    """Only the given invoice months of the export, flattened; the month filter reaches the Parquet scan."""
    return scan_export(landing.read_export(spark, data_dir), months).select(*schemas.FLAT_EXPORT_COLUMNS)


def listing_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The latest sync's snapshot written as a quoted CSV file; returns the file read back."""
    path = path or new_work_dir(spark, "listing-csv")
    export_snapshot_csv(snapshot_status(spark, data_dir).drop("status"), path)
    return read_snapshot_csv(spark, path)


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

_FLAT = """
SELECT billing_account_id AS sub_account_id, project.id AS project_id, invoice.month AS invoice_month,
       service.description AS service_name, cost, currency, usage_start_time, export_time
FROM cost_export
"""

EXPORT_INGEST_SQL = _FLAT

EXPORT_SCAN_MONTHS_SQL = f"{_FLAT} WHERE invoice.month IN ('202608', '202609')"

LISTING_CSV_EXPORT_SQL = f"""
SELECT parent_account_id, sub_account_id, sub_account_name, sub_account_open, project_id, billing_enabled
FROM ({sqlf.SNAPSHOTS}) WHERE snapshot_at = (SELECT max(snapshot_at) FROM project_billing) AND project_id <> ''
"""
