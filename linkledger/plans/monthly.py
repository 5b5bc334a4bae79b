"""The monthly close: last month's cost onto every link, behind a coverage guard.

The job takes the UTC calendar month before its run, aggregates that month
of the export once (held in memory and on disk, since three steps read it),
checks the guard and the totals with one-row results, and only then
writes the new state, once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import schemas, settings
from linkledger.functions.timefn import at_local_hour, instant, latest_instant, previous_month
from linkledger.operators import cost
from linkledger.operators.snapshot import build_snapshots
from linkledger.plans import sql_fragments as sqlf
from linkledger.plans.daily import DailySync
from linkledger.sources import landing
from linkledger.sources.export import flatten_export
from linkledger.sources.state import CLOSE, StateStore
from linkledger.sources.workspace import new_work_dir

log = logging.getLogger(__name__)


class CoverageGuardTripped(RuntimeError):
    """No link matches any cost group: the export is probably missing or wrong."""


class NullCostTotal(RuntimeError):
    """A cost group's total is NULL (all its costs are NULL)."""


def default_close_time(projects: DataFrame, tz: str = settings.TIME_ZONE) -> dt.datetime:
    """The close after the latest landed sync: its local date at the close hour."""
    return at_local_hour(latest_instant(projects, "snapshot_at"), settings.MONTHLY_CLOSE_HOUR, tz)


def close_month(
    spark: SparkSession,
    links: DataFrame,
    export: DataFrame,
    run_at: dt.datetime | str,
    work_dir: str,
) -> DataFrame:
    """Run the monthly close over ``links`` and commit the new state under ``work_dir``; returns it.

    Nothing is written when the export is missing, the guard trips or a group total is NULL.
    """
    if export is None:
        raise ValueError("the monthly close needs the billing export")
    run_at = instant(run_at)
    month = previous_month(run_at, "UTC")
    costs = cost.monthly_cost(flatten_export(export), month, run_at).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cov = cost.cost_coverage(links, costs).first()
        if cost.guard_trips(cov.link_count, cov.matched_count):
            raise CoverageGuardTripped(
                f"monthly close {month}: {cov.link_count} links, {cov.cost_count} cost groups, none matched"
            )
        checks = costs.agg(
            F.count_if(F.col("currency_count") > 1).alias("multi"),
            F.count_if(F.col("prev_month_cost").isNull()).alias("nulls"),
        ).first()
        if checks.nulls:
            raise NullCostTotal(f"monthly close {month}: {checks.nulls} cost groups have a NULL total")
        if checks.multi:
            log.warning("monthly close %s: %d cost groups mix currencies", month, checks.multi)
        merged = cost.merge_monthly_cost(links, costs, run_at)
        return StateStore(spark, f"{work_dir}/state").commit(merged, run_at, job=CLOSE)
    finally:
        costs.unpersist()


# -- jobs over a landed folder -----------------------------------------------------------------


def _close_inputs(spark: SparkSession, data_dir: str):
    run_at = default_close_time(landing.read_projects(spark, data_dir))
    export = landing.read_export(spark, data_dir)
    return run_at, flatten_export(export)


def monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last UTC month's cost per (project, sub-account), as the close after the latest sync sees it."""
    run_at, flat = _close_inputs(spark, data_dir)
    return cost.monthly_cost(flat, previous_month(run_at, "UTC"), run_at)


def multi_currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost groups of that month that mix currencies."""
    return cost.multi_currency_groups(monthly_cost(spark, data_dir))


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guard figures of the close over the landed state."""
    return cost.cost_coverage(landing.read_links(spark, data_dir), monthly_cost(spark, data_dir))


def merge_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's cost merged onto every link of the landed state (no guard, no write)."""
    run_at, flat = _close_inputs(spark, data_dir)
    costs = cost.monthly_cost(flat, previous_month(run_at, "UTC"), run_at)
    return cost.merge_monthly_cost(landing.read_links(spark, data_dir), costs, run_at)


def unmatched_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's cost groups with no link in the landed state and in no landed listing, largest first."""
    accounts, projects = landing.read_accounts(spark, data_dir), landing.read_projects(spark, data_dir)
    listed = build_snapshots(accounts, projects, settings.PARENT_ACCOUNT_ID)
    keys = landing.read_links(spark, data_dir).select(*schemas.COST_KEY).union(listed.select(*schemas.COST_KEY))
    return cost.unmatched_cost(keys, monthly_cost(spark, data_dir)).orderBy(
        F.col("prev_month_cost").desc(), "project_id", "sub_account_id"
    )


def unlinked_still_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """UNLINKED links of the landed state charged last month for later usage, largest first."""
    run_at, flat = _close_inputs(spark, data_dir)
    links = landing.read_links(spark, data_dir)
    return cost.unlinked_still_billed(links, flat, previous_month(run_at, "UTC"), run_at).orderBy(
        F.col("last_month_cost").desc(), *schemas.LINK_KEY
    )


def export_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice month, how many rows and how much cost arrived after that month's close."""
    flat = flatten_export(landing.read_export(spark, data_dir))
    return cost.late_export_share(flat, settings.TIME_ZONE, close_hour=settings.MONTHLY_CLOSE_HOUR)


def monthly_cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed invoice month and currency, how far the links' cost has moved since the close, to decide on a rerun."""
    run_at, flat = _close_inputs(spark, data_dir)
    accounts, projects = landing.read_accounts(spark, data_dir), landing.read_projects(spark, data_dir)
    links = cost.link_starts(landing.read_links(spark, data_dir), build_snapshots(accounts, projects, settings.PARENT_ACCOUNT_ID))
    return cost.cost_restatement(links, flat, run_at, settings.TIME_ZONE, close_hour=settings.MONTHLY_CLOSE_HOUR)


def monthly_cost_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly close job over the landed state, with guard and a single committed write."""
    run_at = default_close_time(landing.read_projects(spark, data_dir))
    return close_month(
        spark,
        landing.read_links(spark, data_dir),
        landing.read_export(spark, data_dir),
        run_at,
        new_work_dir(spark, "monthly-close"),
    )


def month_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sync folded, then the monthly close: the state the month-start alerts read."""
    sync = DailySync.landed(spark, data_dir)
    synced = sync.fold(landing.read_links(spark, data_dir))
    run_at = default_close_time(sync.projects, sync.tz)
    return close_month(spark, synced, sync.export, run_at, sync.work_dir)


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

_CLOSE = f"""
WITH t AS ({sqlf.CLOSE_TIME}),
m AS (SELECT run_at, strftime(date_trunc('month', timezone('UTC', run_at)) - INTERVAL 1 MONTH, '%Y%m') AS month FROM t)
"""

_MONTHLY = """
SELECT e.project.id AS project_id, e.billing_account_id AS sub_account_id, sum(e.cost) AS prev_month_cost,
       min(e.currency) AS cost_currency, count(DISTINCT e.currency) AS currency_count
FROM cost_export e CROSS JOIN m
WHERE e.invoice.month = m.month AND e.export_time <= m.run_at AND e.project.id IS NOT NULL AND e.project.id <> ''
GROUP BY 1, 2
"""

MONTHLY_COST_SQL = f"{_CLOSE} {_MONTHLY}"

MULTI_CURRENCY_GROUPS_SQL = f"{_CLOSE}, c AS ({_MONTHLY}) SELECT * FROM c WHERE currency_count > 1"

COST_COVERAGE_SQL = f"""
{_CLOSE}, c AS ({_MONTHLY})
SELECT (SELECT count(*) FROM link_state) AS link_count,
       (SELECT count(*) FROM c) AS cost_count,
       (SELECT count(*) FROM link_state l JOIN c ON l.project_id = c.project_id AND l.sub_account_id = c.sub_account_id)
         AS matched_count
"""

UNMATCHED_COST_SQL = f"""
{_CLOSE}, c AS ({_MONTHLY}),
known AS (SELECT project_id, sub_account_id FROM link_state UNION SELECT project_id, sub_account_id FROM ({sqlf.SNAPSHOTS}))
SELECT * FROM c
WHERE prev_month_cost > 0
  AND NOT EXISTS (SELECT 1 FROM known l WHERE l.project_id = c.project_id AND l.sub_account_id = c.sub_account_id)
"""

UNLINKED_STILL_BILLED_SQL = f"""
{_CLOSE}
SELECT l.parent_account_id, l.sub_account_id, l.project_id, l.sub_account_name, l.unlinked_at,
       sum(e.cost) AS last_month_cost, min(e.currency) AS cost_currency
FROM link_state l JOIN cost_export e ON l.project_id = e.project.id AND l.sub_account_id = e.billing_account_id CROSS JOIN m
WHERE l.status = 'UNLINKED' AND e.invoice.month = m.month AND e.export_time <= m.run_at
  AND e.usage_start_time >= l.unlinked_at
GROUP BY ALL HAVING sum(e.cost) > 0
ORDER BY last_month_cost DESC, l.parent_account_id, l.sub_account_id, l.project_id
"""

_CLOSE_AT = f"""
timezone('{sqlf.TZ}', (try_strptime(invoice.month || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 4 DAY
                       + INTERVAL {settings.MONTHLY_CLOSE_HOUR} HOUR)::TIMESTAMP)
"""

EXPORT_LATE_SHARE_SQL = f"""
WITH r AS (
  SELECT invoice.month AS invoice_month, cost, export_time,
         {_CLOSE_AT} AS close_at
  FROM cost_export
)
SELECT invoice_month, close_at, count(*) AS row_count, sum(cost) AS total_cost,
       CASE WHEN close_at IS NOT NULL THEN count(*) FILTER (WHERE export_time > close_at) END AS late_rows,
       CASE WHEN close_at IS NOT NULL THEN coalesce(sum(cost) FILTER (WHERE export_time > close_at), 0.0) END AS late_cost,
       CASE WHEN close_at IS NOT NULL THEN count(*) FILTER (WHERE export_time > close_at) / count(*) END AS late_row_share
FROM r GROUP BY invoice_month, close_at ORDER BY invoice_month
"""

MONTHLY_COST_RESTATEMENT_SQL = f"""
{_CLOSE}, links AS (
  SELECT parent_account_id, sub_account_id, project_id, linked_at FROM link_state
  UNION ALL
  SELECT parent_account_id, sub_account_id, project_id, min(snapshot_at) FROM ({sqlf.SNAPSHOTS}) s
  ANTI JOIN link_state USING (parent_account_id, sub_account_id, project_id) GROUP BY ALL
),
r AS (
  SELECT invoice.month AS invoice_month, currency, {_CLOSE_AT} AS closed_at, project.id AS project_id,
         billing_account_id AS sub_account_id, coalesce(cost, 0) AS cost, export_time
  FROM cost_export WHERE project.id <> ''
),
g AS (
  SELECT invoice_month, currency, closed_at, l.parent_account_id, l.sub_account_id, l.project_id,
         coalesce(sum(cost) FILTER (WHERE export_time <= closed_at), 0.0) AS written, sum(cost) AS current
  FROM r JOIN links l ON l.project_id = r.project_id AND l.sub_account_id = r.sub_account_id AND l.linked_at <= closed_at
  WHERE closed_at <= (SELECT run_at FROM m)
  GROUP BY ALL
)
SELECT invoice_month, currency, closed_at, sum(written) AS written_cost, sum(current) AS current_cost,
       sum(current) - sum(written) AS difference, count(*) FILTER (WHERE abs(current - written) >= 0.01) AS restated_links
FROM g GROUP BY ALL ORDER BY invoice_month, currency
"""

MERGE_MONTHLY_COST_SQL = f"""
{_CLOSE}, c AS ({_MONTHLY}),
j AS (
  SELECT l.*, c.project_id IS NOT NULL AS in_c,
         CASE WHEN c.project_id IS NOT NULL THEN c.prev_month_cost ELSE 0.0 END AS new_cost,
         CASE WHEN c.project_id IS NOT NULL THEN c.cost_currency END AS new_currency
  FROM link_state l LEFT JOIN c ON l.project_id = c.project_id AND l.sub_account_id = c.sub_account_id
)
SELECT parent_account_id, sub_account_id, sub_account_name, project_id, billing_enabled, sub_account_open, status,
       linked_at, unlinked_at, relinked_at, link_count, last_fetched_at,
       CASE WHEN prev_month_cost IS DISTINCT FROM new_cost OR cost_currency IS DISTINCT FROM new_currency
            THEN (SELECT run_at FROM m) ELSE updated_at END AS updated_at,
       new_cost AS prev_month_cost, new_currency AS cost_currency, ever_billed, first_billed_month, billing_newly_started
FROM j
"""
