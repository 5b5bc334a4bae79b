"""Reconciliation and diagnostic queries an operator runs by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.timefn import instant, previous_month, ts_lit


def status_counts(links: DataFrame) -> DataFrame:
    """Links per status, largest first."""
    return links.groupBy("status").agg(F.count(F.lit(1)).alias("link_count")).orderBy(
        F.col("link_count").desc(), "status"
    )


def last_batch_time(links: DataFrame) -> DataFrame:
    """The latest ``last_fetched_at``: when the daily sync last saw any link (NULL when empty)."""
    return links.agg(F.max("last_fetched_at").alias("last_fetched_at"))


def flagged_links(links: DataFrame) -> DataFrame:
    """Whole state rows still carrying the newly-started flag."""
    return links.filter(F.col("billing_newly_started"))


def export_freshness(export: DataFrame) -> DataFrame:
    """Latest export time and the export's row count."""
    return export.agg(F.max("export_time").alias("max_export_time"), F.count(F.lit(1)).alias("row_count"))


def export_daily_volume(flat_export: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Rows per UTC usage date from ``days`` before as_of's UTC date on (no upper bound), newest first.

    The date bound is applied to the raw timestamp, so it is pushed into the scan.
    """
    start = instant(as_of).date() - dt.timedelta(days=days)
    start_at = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    return (
        flat_export.filter(F.col("usage_start_time") >= ts_lit(start_at))
        .groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("usage_start_time"))).alias("usage_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("usage_date").desc())
    )


def cost_by_currency(flat_export: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Last UTC month's rounded cost per (project, sub-account, currency), projectless charges included."""
    month = previous_month(as_of, "UTC")
    return (
        flat_export.filter(F.col("invoice_month") == month)
        .groupBy("project_id", "sub_account_id", "currency")
        .agg(F.round(F.sum("cost"), 2).alias("total_cost"))
        .orderBy(F.col("total_cost").desc(), "project_id", "sub_account_id", "currency")
    )


def billed_projects(flat_export: DataFrame) -> DataFrame:
    """Projects whose unrounded all-time cost, over every sub-account and currency, is positive."""
    return flat_export.groupBy("project_id").agg(F.sum("cost").alias("_total")).filter(F.col("_total") > 0)


def lifetime_cost(flat_export: DataFrame) -> DataFrame:
    """All-time cost per project across sub-accounts and currencies, when the unrounded total is positive."""
    return (
        billed_projects(flat_export)
        .select("project_id", F.round("_total", 2).alias("total_cost"))
        .orderBy(F.col("total_cost").desc(), "project_id")
    )


def unbilled_candidates(links: DataFrame, flat_export: DataFrame) -> DataFrame:
    """Links whose project never had a positive lifetime cost."""
    billed = billed_projects(flat_export).select("project_id")
    return links.join(billed, "project_id", "left_anti").select(
        "parent_account_id", "sub_account_id", "project_id", "sub_account_name", "status"
    )
