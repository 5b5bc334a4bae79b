"""Reports on customers for sales, customer care and management, over a landed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger import settings
from linkledger.functions.timefn import latest_instant, local_date_of, month_text, months_before
from linkledger.operators import customers
from linkledger.operators.snapshot import build_snapshots
from linkledger.plans import sql_fragments as sqlf
from linkledger.plans.daily import DailySync
from linkledger.sources import landing


def customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's itemised invoice of every customer, named as the latest sync lists them."""
    accounts = landing.read_accounts(spark, data_dir)
    latest = latest_instant(accounts, "snapshot_at")
    month = months_before(latest, 1, settings.TIME_ZONE)
    return customers.customer_invoices(landing.read_export(spark, data_dir), month, customers.customer_names(accounts, latest))


def customer_monthly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with movement last month, from the state after that month's last sync."""
    sync = DailySync.landed(spark, data_dir)
    month, month_before = (months_before(sync.runs()[-1], n, sync.tz) for n in (1, 2))
    runs = [t for t in sync.runs() if month_text(local_date_of(t, sync.tz)) <= month]
    links = sync.fold(landing.read_links(spark, data_dir), runs)
    names = customers.customer_names(sync.accounts, runs[-1])
    return customers.customer_monthly_review(links, sync.export, names, month, month_before, sync.tz)


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link that a landed sync found new, back, gone, disabled or closed."""
    sync = DailySync.landed(spark, data_dir, with_export=False)
    snapshots = build_snapshots(sync.accounts, sync.projects, sync.parent_id)
    return customers.link_changes(landing.read_links(spark, data_dir), snapshots, sync.runs())


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links gained and lost per month, up to the last full month before the landed state was written."""
    links = landing.read_links(spark, data_dir)
    written = latest_instant(links, "last_fetched_at")
    return customers.monthly_churn(links, months_before(written, 1, settings.TIME_ZONE), settings.TIME_ZONE).orderBy("month")


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

CUSTOMER_INVOICES_SQL = f"""
WITH t AS (SELECT max(snapshot_at) AS t FROM billing_accounts),
m AS (SELECT strftime(date_trunc('month', timezone('{sqlf.TZ}', t)) - INTERVAL 1 MONTH, '%Y%m') AS month FROM t),
r AS (
  SELECT billing_account_id AS sub_account_id, currency, nullif(project.id, '') AS project_id,
         service.description AS service_name, coalesce(cost, 0) AS cost,
         coalesce(list_sum(list_transform(credits, lambda c: coalesce(c.amount, 0))), 0) AS credit
  FROM cost_export WHERE invoice.month = (SELECT month FROM m)
),
g AS (
  SELECT sub_account_id, currency, project_id, service_name, sum(cost) AS charges, sum(credit) AS credits,
         sum(cost) + sum(credit) AS amount
  FROM r GROUP BY ALL
)
SELECT g.sub_account_id,
       (SELECT max(nullif(display_name, '')) FROM billing_accounts a
        WHERE a.name = 'billingAccounts/' || g.sub_account_id AND a.snapshot_at = (SELECT t FROM t)) AS sub_account_name,
       currency, project_id, service_name, charges, credits, amount,
       sum(amount) OVER (PARTITION BY sub_account_id, currency) AS invoice_total
FROM g
"""

LINK_CHANGES_SQL = f"""
WITH runs AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n
              FROM (SELECT DISTINCT snapshot_at FROM project_billing)),
listed AS (SELECT r.n, s.*, {sqlf.STATUS_RULE} AS status FROM ({sqlf.SNAPSHOTS}) s JOIN runs r USING (snapshot_at)),
known AS (
  SELECT 0 AS n, parent_account_id, sub_account_id, project_id, sub_account_name, status FROM link_state
  UNION ALL SELECT n, parent_account_id, sub_account_id, project_id, sub_account_name, status FROM listed
),
k AS (SELECT parent_account_id, sub_account_id, project_id, min(n) AS since FROM known GROUP BY ALL),
steps AS (SELECT k.*, r.n FROM k JOIN (SELECT n FROM runs UNION ALL SELECT 0) r ON r.n >= k.since),
history AS (
  SELECT s.n, s.parent_account_id, s.sub_account_id, s.project_id, coalesce(o.status, 'UNLINKED') AS status,
         o.n AS seen_at
  FROM steps s LEFT JOIN known o USING (n, parent_account_id, sub_account_id, project_id)
),
compared AS (
  SELECT *, lag(status) OVER w AS old_status, max(seen_at) OVER w AS named_at
  FROM history WINDOW w AS (PARTITION BY parent_account_id, sub_account_id, project_id ORDER BY n)
)
SELECT r.snapshot_at, c.parent_account_id, c.sub_account_id, c.project_id, o.sub_account_name, c.old_status,
       c.status AS new_status
FROM compared c JOIN runs r USING (n)
JOIN known o ON o.n = c.named_at AND o.parent_account_id = c.parent_account_id
            AND o.sub_account_id = c.sub_account_id AND o.project_id = c.project_id
WHERE c.old_status IS DISTINCT FROM c.status
"""

MONTHLY_CHURN_SQL = f"""
WITH l AS (SELECT timezone('{sqlf.TZ}', linked_at) AS linked, timezone('{sqlf.TZ}', unlinked_at) AS unlinked,
                  timezone('{sqlf.TZ}', last_fetched_at) AS fetched FROM link_state),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(linked)) FROM l)::TIMESTAMP,
                                    (SELECT date_trunc('month', max(fetched)) FROM l)::TIMESTAMP - INTERVAL 1 MONTH,
                                    INTERVAL 1 MONTH)) AS a),
c AS (
  SELECT a, count(*) FILTER (WHERE linked < a AND (unlinked IS NULL OR unlinked >= a)) AS opening_links,
         count(*) FILTER (WHERE linked >= a AND linked < a + INTERVAL 1 MONTH) AS linked,
         count(*) FILTER (WHERE unlinked >= a AND unlinked < a + INTERVAL 1 MONTH) AS unlinked,
         count(*) FILTER (WHERE linked < a + INTERVAL 1 MONTH
                            AND (unlinked IS NULL OR unlinked >= a + INTERVAL 1 MONTH)) AS closing_links
  FROM m CROSS JOIN l GROUP BY a
)
SELECT strftime(a, '%Y%m') AS month, opening_links, linked, unlinked, closing_links,
       CASE WHEN opening_links > 0 THEN unlinked / opening_links END AS churn_rate
FROM c ORDER BY a
"""
