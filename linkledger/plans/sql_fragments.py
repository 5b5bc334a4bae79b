"""DuckDB SQL fragments shared by the jobs' reference SQL.

Each job that SQL can state has a reference query beside its code, written
for DuckDB over the landed tables registered as views under their table
names.  Tests run both and compare.  These fragments spell out, once, the
times a job derives from the landed data and the snapshot of a sync.
"""

from linkledger import settings

PARENT = settings.PARENT_ACCOUNT_ID
TZ = settings.TIME_ZONE

# Alert time: the alert hour on the local date of the latest landed sync.
ALERT_TIME = (
    f"SELECT timezone('{TZ}', (timezone('{TZ}', max(snapshot_at))::DATE + INTERVAL {settings.ALERT_HOUR} HOUR))"
    " AS as_of FROM project_billing"
)
# Monthly close time: the close hour on the local date of the latest landed sync.
CLOSE_TIME = (
    f"SELECT timezone('{TZ}', (timezone('{TZ}', max(snapshot_at))::DATE + INTERVAL {settings.MONTHLY_CLOSE_HOUR} HOUR))"
    " AS run_at FROM project_billing"
)

# Snapshot rows of every sync, with snapshot_at.
SNAPSHOTS = f"""
SELECT DISTINCT a.snapshot_at,
       '{PARENT}' AS parent_account_id,
       regexp_extract(a.name, '[^/]*$') AS sub_account_id,
       nullif(a.display_name, '') AS sub_account_name,
       p.project_id,
       p.billing_enabled,
       a.open AS sub_account_open
FROM billing_accounts a
JOIN project_billing p ON p.billing_account_name = a.name AND p.snapshot_at = a.snapshot_at
WHERE a.master_billing_account = 'billingAccounts/{PARENT}'
"""

STATUS_RULE = (
    "CASE WHEN NOT billing_enabled THEN 'BILLING_DISABLED' "
    "WHEN NOT sub_account_open THEN 'SUB_CLOSED' ELSE 'ACTIVE' END"
)

LINK_COLUMNS = (
    "parent_account_id, sub_account_id, sub_account_name, project_id, billing_enabled, sub_account_open, status, "
    "linked_at, unlinked_at, relinked_at, link_count, last_fetched_at, updated_at, prev_month_cost, cost_currency, "
    "ever_billed, first_billed_month, billing_newly_started"
)

ERROR_SEVERITY = "severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')"
MONITORS = (
    "SELECT * FROM (VALUES ('cloud_run_job', 'link-collector'), ('cloud_run_job', 'cost-updater'), "
    "('cloud_run_revision', 'alert-handler')) AS m(resource_type, resource_name)"
)
# Monitored error records, one per insert_id.
MONITORED_ERRORS = f"""
SELECT DISTINCT ON (l.insert_id) l.*
FROM run_logs l JOIN ({MONITORS}) m USING (resource_type, resource_name)
WHERE {ERROR_SEVERITY}
"""


def half_up(expr: str, digits: int) -> str:
    """Round half away from zero on the decimal value of a double, as Spark's ``round`` does."""
    return f"round(({expr})::DECIMAL(38, 10), {digits})::DOUBLE"


def local_day(expr: str) -> str:
    return f"strftime(timezone('{TZ}', {expr}), '%Y-%m-%d')"


def reset(base: str, t: str) -> str:
    """The flag reset of run ``t`` (a one-row relation with column T) over ``base``."""
    return f"""
SELECT b.* REPLACE (
  CASE WHEN timezone('{TZ}', b.last_fetched_at)::DATE < timezone('{TZ}', t.T)::DATE THEN false
       ELSE b.billing_newly_started END AS billing_newly_started)
FROM {base} b CROSS JOIN {t} t
"""


def merge(base: str, snap: str, t: str) -> str:
    """The snapshot merge of run ``t`` over ``base`` with snapshot ``snap``."""
    changed = (
        "o.sub_account_name IS DISTINCT FROM s.sub_account_name OR o.billing_enabled IS DISTINCT FROM s.billing_enabled"
        " OR o.sub_account_open IS DISTINCT FROM s.sub_account_open"
    )
    relink = "(s.in_s AND o.in_l AND o.status = 'UNLINKED')"
    insert = "(s.in_s AND o.in_l IS NULL)"
    return f"""
SELECT coalesce(o.parent_account_id, s.parent_account_id) AS parent_account_id,
       coalesce(o.sub_account_id, s.sub_account_id) AS sub_account_id,
       CASE WHEN s.in_s THEN s.sub_account_name ELSE o.sub_account_name END AS sub_account_name,
       coalesce(o.project_id, s.project_id) AS project_id,
       CASE WHEN s.in_s THEN s.billing_enabled ELSE o.billing_enabled END AS billing_enabled,
       CASE WHEN s.in_s THEN s.sub_account_open ELSE o.sub_account_open END AS sub_account_open,
       CASE WHEN s.in_s THEN s.status ELSE o.status END AS status,
       CASE WHEN {insert} THEN t.T ELSE o.linked_at END AS linked_at,
       CASE WHEN {relink} OR {insert} THEN NULL ELSE o.unlinked_at END AS unlinked_at,
       CASE WHEN {relink} THEN t.T WHEN {insert} THEN NULL ELSE o.relinked_at END AS relinked_at,
       CASE WHEN {relink} THEN o.link_count + 1 WHEN {insert} THEN 1 ELSE o.link_count END AS link_count,
       CASE WHEN s.in_s THEN t.T ELSE o.last_fetched_at END AS last_fetched_at,
       CASE WHEN {relink} OR {insert} THEN t.T
            WHEN s.in_s AND ({changed}) THEN t.T ELSE o.updated_at END AS updated_at,
       o.prev_month_cost, o.cost_currency,
       CASE WHEN {insert} THEN false ELSE o.ever_billed END AS ever_billed,
       o.first_billed_month,
       CASE WHEN {insert} THEN false ELSE o.billing_newly_started END AS billing_newly_started
FROM (SELECT *, true AS in_l FROM {base}) o
FULL OUTER JOIN (SELECT *, {STATUS_RULE} AS status, true AS in_s FROM {snap}) s
  ON o.parent_account_id = s.parent_account_id AND o.sub_account_id = s.sub_account_id AND o.project_id = s.project_id
CROSS JOIN {t} t
"""


def unlink(base: str, t: str) -> str:
    gone = "(b.status <> 'UNLINKED' AND b.last_fetched_at < t.T)"
    return f"""
SELECT b.* REPLACE (
  CASE WHEN {gone} THEN 'UNLINKED' ELSE b.status END AS status,
  CASE WHEN {gone} THEN t.T ELSE b.unlinked_at END AS unlinked_at,
  CASE WHEN {gone} THEN t.T ELSE b.updated_at END AS updated_at)
FROM {base} b CROSS JOIN {t} t
"""


def billed_history(cutoff: str | None) -> str:
    where = f"WHERE e.export_time <= (SELECT T FROM {cutoff})" if cutoff else ""
    return f"""
SELECT e.project.id AS project_id, e.billing_account_id AS sub_account_id,
       min(e.invoice.month) AS first_billed_month, sum(e.cost) AS total_cost
FROM cost_export e {where}
GROUP BY 1, 2 HAVING sum(e.cost) > 0
"""


def latch(base: str, history: str, t: str) -> str:
    first = "(h.project_id IS NOT NULL AND NOT b.ever_billed)"
    moved = f"({first} OR (h.project_id IS NOT NULL AND b.ever_billed AND h.first_billed_month < b.first_billed_month))"
    return f"""
SELECT b.* REPLACE (
  CASE WHEN {first} THEN true ELSE b.ever_billed END AS ever_billed,
  CASE WHEN {moved} THEN h.first_billed_month ELSE b.first_billed_month END AS first_billed_month,
  CASE WHEN {first} THEN b.status <> 'UNLINKED' ELSE b.billing_newly_started END AS billing_newly_started,
  CASE WHEN {moved} THEN t.T ELSE b.updated_at END AS updated_at)
FROM {base} b
LEFT JOIN ({history}) h ON b.project_id = h.project_id AND b.sub_account_id = h.sub_account_id
CROSS JOIN {t} t
"""
