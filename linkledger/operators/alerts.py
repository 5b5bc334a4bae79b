"""The built-in alerts over the link state and the export.

Each returns the rows of one digest, already in digest order.  The first
sort keys are the alert's own; the remaining output columns follow as
tie-breakers so the first rows of a digest are always the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger import schemas, settings
from linkledger.functions.timefn import local_day_text, months_before, ts_lit
from linkledger.sources.export import flatten_export


def _linked_date(tz: str) -> Column:
    return local_day_text(F.col("linked_at"), tz).alias("linked_date")


def alert_newly_started(links: DataFrame, tz: str = settings.TIME_ZONE) -> DataFrame:
    """Links flagged by the latest sync as newly billed, any status; newest first month first."""
    return (
        links.filter(F.col("billing_newly_started"))
        .select("sub_account_name", "project_id", "first_billed_month", _linked_date(tz))
        .orderBy(
            F.col("first_billed_month").desc(),
            F.col("sub_account_name").asc_nulls_first(),
            "project_id",
            "linked_date",
        )
    )


def alert_zero_cost(links: DataFrame, tz: str = settings.TIME_ZONE) -> DataFrame:
    """ACTIVE links whose last month cost is exactly 0 (NULL and negative are not)."""
    return (
        links.filter((F.col("status") == schemas.ACTIVE) & (F.col("prev_month_cost") == 0))
        .select("sub_account_name", "project_id", "prev_month_cost", "ever_billed", _linked_date(tz), "linked_at")
        .orderBy("ever_billed", "linked_at", F.col("sub_account_name").asc_nulls_first(), "project_id")
        .drop("linked_at")
    )


def alert_never_billed(links: DataFrame, tz: str = settings.TIME_ZONE) -> DataFrame:
    """ACTIVE links never billed, oldest link first."""
    return (
        links.filter((F.col("status") == schemas.ACTIVE) & ~F.col("ever_billed"))
        .select("sub_account_name", "project_id", _linked_date(tz), "linked_at")
        .orderBy("linked_at", F.col("sub_account_name").asc_nulls_first(), "project_id")
        .drop("linked_at")
    )


def surge_months(as_of: dt.datetime | str, tz: str = settings.TIME_ZONE) -> tuple[str, str]:
    """(month before last, last month): the two complete local months before ``as_of``."""
    return months_before(as_of, 2, tz), months_before(as_of, 1, tz)


def month_pair_totals(flat: DataFrame, keys: list[str], prev2: str, prev: str) -> DataFrame:
    """Per key, the cost totals of two months in one conditional aggregate (one scan).

    Only rows of the two months are read; a month without rows, or with only
    NULL costs, gives a NULL total.
    """
    month = F.col("invoice_month")
    return (
        flat.filter(month.isin(prev2, prev))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(month == prev2, F.col("cost"))).alias("_prev2"),
            F.sum(F.when(month == prev, F.col("cost"))).alias("_prev"),
        )
    )


def surged(ratio: float = settings.SURGE_RATIO) -> Column:
    """Whether a row of month-pair totals exceeds ``ratio`` times a positive month before."""
    return (F.col("_prev2") > 0) & (F.col("_prev") > F.col("_prev2") * ratio)


def surging(totals: DataFrame, ratio: float) -> DataFrame:
    """Keys whose last month exceeds ``ratio`` times a positive month before, with rounded figures."""
    growth = F.try_divide(F.col("_prev") - F.col("_prev2"), F.col("_prev2")) * 100
    return totals.filter(surged(ratio)).select(
        "*",
        F.round("_prev2", 2).alias("prev2_cost"),
        F.round("_prev", 2).alias("prev_cost"),
        F.round(growth, 1).alias("growth_pct"),
    )


def _export_as_of(export: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return flatten_export(export.filter(F.col("export_time") <= ts_lit(as_of)))


def alert_cost_surge(
    links: DataFrame,
    export: DataFrame,
    as_of: dt.datetime | str,
    tz: str = settings.TIME_ZONE,
    ratio: float = settings.SURGE_RATIO,
) -> DataFrame:
    """ACTIVE links whose project's last local month cost rose above ``ratio`` times the month before."""
    prev2, prev = surge_months(as_of, tz)
    flat = _export_as_of(export, as_of).filter(F.col("project_id").isNotNull())
    totals = surging(month_pair_totals(flat, ["sub_account_id", "project_id"], prev2, prev), ratio)
    active = links.filter(F.col("status") == schemas.ACTIVE).select("sub_account_id", "project_id", "sub_account_name")
    return (
        totals.join(active, ["sub_account_id", "project_id"], "inner")
        .select("sub_account_name", "project_id", "prev2_cost", "prev_cost", "growth_pct")
        .orderBy(
            F.col("growth_pct").desc(),
            F.col("sub_account_name").asc_nulls_first(),
            "project_id",
            "prev2_cost",
            "prev_cost",
        )
    )


def alert_subscription_surge(
    export: DataFrame,
    as_of: dt.datetime | str,
    tz: str = settings.TIME_ZONE,
    ratio: float = settings.SURGE_RATIO,
) -> DataFrame:
    """Charges without a project, per (sub-account, service), that rose above ``ratio`` times the month before."""
    prev2, prev = surge_months(as_of, tz)
    project = F.col("project_id")
    flat = _export_as_of(export, as_of).filter(
        (project.isNull() | (project == "")) & F.col("service_name").isNotNull()
    )
    totals = surging(month_pair_totals(flat, ["sub_account_id", "service_name"], prev2, prev), ratio)
    return totals.select("sub_account_id", "service_name", "prev2_cost", "prev_cost", "growth_pct").orderBy(
        F.col("growth_pct").desc(), "sub_account_id", "service_name", "prev2_cost", "prev_cost"
    )


def surge_totals(export: DataFrame, as_of: dt.datetime | str, tz: str = settings.TIME_ZONE) -> DataFrame:
    """The month-pair totals of both surge alerts from one pass over the export.

    Each row of the two months feeds the key of each alert it belongs to: its
    project (any non-NULL id, '' included) and, for a charge without a
    project, its service.  Output: ``sub_account_id, kind, key, _prev2, _prev``
    with ``kind`` ``project`` or ``service``.
    """
    prev2, prev = surge_months(as_of, tz)
    project, service = F.col("project_id"), F.col("service_name")
    projectless = project.isNull() | (project == "")
    keys = F.array(
        F.when(project.isNotNull(), F.struct(F.lit("project").alias("kind"), project.alias("key"))),
        F.when(projectless & service.isNotNull(), F.struct(F.lit("service").alias("kind"), service.alias("key"))),
    )
    rows = _export_as_of(export, as_of).filter(F.col("invoice_month").isin(prev2, prev))
    expanded = rows.select(
        "sub_account_id", "invoice_month", "cost", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k")
    ).select("sub_account_id", "invoice_month", "cost", "k.kind", "k.key")
    return month_pair_totals(expanded, ["sub_account_id", "kind", "key"], prev2, prev)


def cost_surge_from(totals: DataFrame, links: DataFrame, ratio: float = settings.SURGE_RATIO) -> DataFrame:
    """``alert_cost_surge`` from ``surge_totals``."""
    per_project = totals.filter(F.col("kind") == "project").withColumnRenamed("key", "project_id").drop("kind")
    active = links.filter(F.col("status") == schemas.ACTIVE).select("sub_account_id", "project_id", "sub_account_name")
    return (
        surging(per_project, ratio)
        .join(active, ["sub_account_id", "project_id"], "inner")
        .select("sub_account_name", "project_id", "prev2_cost", "prev_cost", "growth_pct")
        .orderBy(
            F.col("growth_pct").desc(),
            F.col("sub_account_name").asc_nulls_first(),
            "project_id",
            "prev2_cost",
            "prev_cost",
        )
    )


def subscription_surge_from(totals: DataFrame, ratio: float = settings.SURGE_RATIO) -> DataFrame:
    """``alert_subscription_surge`` from ``surge_totals``."""
    per_service = totals.filter(F.col("kind") == "service").withColumnRenamed("key", "service_name").drop("kind")
    return (
        surging(per_service, ratio)
        .select("sub_account_id", "service_name", "prev2_cost", "prev_cost", "growth_pct")
        .orderBy(F.col("growth_pct").desc(), "sub_account_id", "service_name", "prev2_cost", "prev_cost")
    )
