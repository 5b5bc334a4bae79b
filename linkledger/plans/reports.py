"""Diagnostic and alert reports over a landed folder.

Reports that read "now" take it from the landed data: the alert time is the
alert hour on the local date of the latest landed sync.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import settings
from linkledger.functions.timefn import at_local_hour, latest_instant
from linkledger.operators import alerts, diagnostics
from linkledger.operators.validation import state_problems
from linkledger.plans import sql_fragments as sqlf
from linkledger.plans.daily import DailySync
from linkledger.plans.monthly import month_end_state
from linkledger.sources import landing
from linkledger.sources.export import flatten_export


def alert_time(spark: SparkSession, data_dir: str, tz: str = settings.TIME_ZONE) -> dt.datetime:
    """The alert run after the latest landed sync: its local date at the alert hour."""
    return at_local_hour(latest_instant(landing.read_projects(spark, data_dir), "snapshot_at"), settings.ALERT_HOUR, tz)


def _links(spark, data_dir):
    return landing.read_links(spark, data_dir)


def _flat(spark, data_dir):
    return flatten_export(landing.read_export(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.status_counts(_links(spark, data_dir))


def last_batch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.last_batch_time(_links(spark, data_dir))


def flagged_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.flagged_links(_links(spark, data_dir))


def link_state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_problems(_links(spark, data_dir))


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.export_freshness(landing.read_export(spark, data_dir))


def export_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.export_daily_volume(_flat(spark, data_dir), alert_time(spark, data_dir))


def cost_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.cost_by_currency(_flat(spark, data_dir), alert_time(spark, data_dir))


def lifetime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.lifetime_cost(_flat(spark, data_dir))


def unbilled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unbilled_candidates(_links(spark, data_dir), _flat(spark, data_dir))


def alert_newly_started(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_newly_started(_links(spark, data_dir))


def alert_zero_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_zero_cost(_links(spark, data_dir))


def alert_never_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_never_billed(_links(spark, data_dir))


def alert_cost_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_cost_surge(
        _links(spark, data_dir), landing.read_export(spark, data_dir), alert_time(spark, data_dir)
    )


def alert_subscription_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_subscription_surge(landing.read_export(spark, data_dir), alert_time(spark, data_dir))


def newly_started_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which projects started to incur cost in the latest sync: the newly-started alert over the synced state."""
    sync = DailySync.landed(spark, data_dir)
    return alerts.alert_newly_started(sync.fold(_links(spark, data_dir)), sync.tz)


def zero_cost_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-cost alert over the state after the syncs and the monthly close."""
    return alerts.alert_zero_cost(month_end_state(spark, data_dir))


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

STATUS_COUNTS_SQL = "SELECT status, count(*) AS link_count FROM link_state GROUP BY status ORDER BY link_count DESC, status"

LAST_BATCH_TIME_SQL = "SELECT max(last_fetched_at) AS last_fetched_at FROM link_state"

FLAGGED_LINKS_SQL = "SELECT * FROM link_state WHERE billing_newly_started"

LINK_STATE_VALIDATION_SQL = """
WITH c AS (
  SELECT
    (SELECT count(*) FROM (SELECT 1 FROM link_state GROUP BY parent_account_id, sub_account_id, project_id
                           HAVING count(*) > 1)) AS duplicate_key,
    count(*) FILTER (WHERE parent_account_id IS NULL OR sub_account_id IS NULL OR project_id IS NULL
      OR billing_enabled IS NULL OR sub_account_open IS NULL OR status IS NULL OR linked_at IS NULL
      OR link_count IS NULL OR last_fetched_at IS NULL OR updated_at IS NULL OR ever_billed IS NULL
      OR billing_newly_started IS NULL) AS required_null,
    count(*) FILTER (WHERE coalesce(status NOT IN ('ACTIVE', 'BILLING_DISABLED', 'SUB_CLOSED', 'UNLINKED'), false))
      AS bad_status,
    count(*) FILTER (WHERE coalesce((status = 'UNLINKED') <> (unlinked_at IS NOT NULL), false)) AS unlinked_mismatch,
    count(*) FILTER (WHERE coalesce((relinked_at IS NULL AND link_count > 1) OR (relinked_at IS NOT NULL AND link_count = 1)
      OR link_count < 1, false)) AS relink_mismatch,
    count(*) FILTER (WHERE coalesce((NOT ever_billed AND first_billed_month IS NOT NULL)
      OR (ever_billed AND first_billed_month IS NULL), false)) AS billed_mismatch,
    count(*) FILTER (WHERE first_billed_month IS NOT NULL
      AND NOT coalesce(regexp_full_match(first_billed_month, '[0-9]{4}(0[1-9]|1[0-2])'), false)) AS bad_month
  FROM link_state
)
SELECT * FROM (UNPIVOT c ON duplicate_key, required_null, bad_status, unlinked_mismatch, relink_mismatch,
               billed_mismatch, bad_month INTO NAME "check" VALUE violations)
"""

EXPORT_FRESHNESS_SQL = "SELECT max(export_time) AS max_export_time, count(*) AS row_count FROM cost_export"

EXPORT_DAILY_VOLUME_SQL = f"""
WITH t AS ({sqlf.ALERT_TIME})
SELECT timezone('UTC', usage_start_time)::DATE AS usage_date, count(*) AS row_count
FROM cost_export CROSS JOIN t
WHERE timezone('UTC', usage_start_time)::DATE >= (timezone('UTC', t.as_of)::DATE - INTERVAL 7 DAY)::DATE
GROUP BY 1 ORDER BY 1 DESC
"""

COST_BY_CURRENCY_SQL = f"""
WITH t AS ({sqlf.ALERT_TIME}),
m AS (SELECT strftime(date_trunc('month', timezone('UTC', as_of)) - INTERVAL 1 MONTH, '%Y%m') AS month FROM t)
SELECT e.project.id AS project_id, e.billing_account_id AS sub_account_id, e.currency,
       {sqlf.half_up('sum(e.cost)', 2)} AS total_cost
FROM cost_export e CROSS JOIN m WHERE e.invoice.month = m.month
GROUP BY 1, 2, 3
ORDER BY total_cost DESC NULLS LAST, project_id NULLS FIRST, sub_account_id NULLS FIRST, currency NULLS FIRST
"""

_LIFETIME = "SELECT project.id AS project_id, sum(cost) AS total FROM cost_export GROUP BY 1 HAVING sum(cost) > 0"

LIFETIME_COST_SQL = f"""
SELECT project_id, {sqlf.half_up('total', 2)} AS total_cost FROM ({_LIFETIME})
ORDER BY total_cost DESC, project_id NULLS FIRST
"""

UNBILLED_CANDIDATES_SQL = f"""
SELECT l.parent_account_id, l.sub_account_id, l.project_id, l.sub_account_name, l.status
FROM link_state l WHERE NOT EXISTS (SELECT 1 FROM ({_LIFETIME}) b WHERE b.project_id = l.project_id)
"""

ALERT_NEWLY_STARTED_SQL = f"""
SELECT sub_account_name, project_id, first_billed_month, {sqlf.local_day('linked_at')} AS linked_date
FROM link_state WHERE billing_newly_started
ORDER BY first_billed_month DESC NULLS LAST, sub_account_name NULLS FIRST, project_id, linked_date
"""

ALERT_ZERO_COST_SQL = f"""
SELECT sub_account_name, project_id, prev_month_cost, ever_billed, {sqlf.local_day('linked_at')} AS linked_date
FROM link_state WHERE status = 'ACTIVE' AND prev_month_cost = 0
ORDER BY ever_billed, linked_at, sub_account_name NULLS FIRST, project_id
"""

ALERT_NEVER_BILLED_SQL = f"""
SELECT sub_account_name, project_id, {sqlf.local_day('linked_at')} AS linked_date
FROM link_state WHERE status = 'ACTIVE' AND NOT ever_billed
ORDER BY linked_at, sub_account_name NULLS FIRST, project_id
"""


def _surge_sql(keys: str, where: str, join_links: bool) -> str:
    months = f"""
WITH t AS ({sqlf.ALERT_TIME}),
m AS (SELECT as_of,
             strftime(date_trunc('month', timezone('{sqlf.TZ}', as_of)) - INTERVAL 1 MONTH, '%Y%m') AS prev,
             strftime(date_trunc('month', timezone('{sqlf.TZ}', as_of)) - INTERVAL 2 MONTH, '%Y%m') AS prev2 FROM t),
g AS (SELECT {keys},
             sum(CASE WHEN e.invoice.month = m.prev2 THEN e.cost END) AS p2,
             sum(CASE WHEN e.invoice.month = m.prev THEN e.cost END) AS p1
      FROM cost_export e CROSS JOIN m WHERE e.export_time <= m.as_of AND {where} GROUP BY ALL)
"""
    figures = (
        f"{sqlf.half_up('g.p2', 2)} AS prev2_cost, {sqlf.half_up('g.p1', 2)} AS prev_cost, "
        f"{sqlf.half_up('(g.p1 - g.p2) / g.p2 * 100', 1)} AS growth_pct"
    )
    if join_links:
        return f"""{months}
SELECT l.sub_account_name, g.project_id, {figures}
FROM g JOIN link_state l ON l.sub_account_id = g.sub_account_id AND l.project_id = g.project_id
WHERE l.status = 'ACTIVE' AND g.p2 > 0 AND g.p1 > g.p2 * 1.3
ORDER BY growth_pct DESC, sub_account_name NULLS FIRST, project_id, prev2_cost, prev_cost
"""
    return f"""{months}
SELECT g.sub_account_id, g.service_name, {figures}
FROM g WHERE g.p2 > 0 AND g.p1 > g.p2 * 1.3
ORDER BY growth_pct DESC, sub_account_id, service_name, prev2_cost, prev_cost
"""


ALERT_COST_SURGE_SQL = _surge_sql(
    "e.billing_account_id AS sub_account_id, e.project.id AS project_id", "e.project.id IS NOT NULL", True
)

ALERT_SUBSCRIPTION_SURGE_SQL = _surge_sql(
    "e.billing_account_id AS sub_account_id, e.service.description AS service_name",
    "(e.project IS NULL OR e.project.id IS NULL OR e.project.id = '') AND e.service.description IS NOT NULL",
    False,
)
