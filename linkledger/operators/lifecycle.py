"""The daily link lifecycle: reset, merge, unlink and billing latch.

Each step maps the whole state to the whole new state in a single
``select``, so every new value is computed from the old row (as SQL
assignments are), never from a value set earlier in the same step.

Steps, in the order a daily run applies them with one shared timestamp:

1. ``reset_newly_started`` clears yesterday's one-day flags.
2. ``merge_snapshot`` relinks, refreshes or inserts every listed link.
3. ``mark_unlinked`` soft-deletes links the run did not see.
4. ``merge_billed`` latches first billing from the export history.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions.timefn import local_date, local_date_of, ts_lit
from linkledger.operators.snapshot import classify_status

log = logging.getLogger(__name__)

# Change kinds recorded in the ``_change`` column by the marked variants.
INSERTED, RELINKED, UPDATED, UNCHANGED, UNLINKED_NOW = "inserted", "relinked", "updated", "unchanged", "unlinked"
CHANGE_COL = "_change"


def _keep_other_columns(df: DataFrame, replaced: dict[str, Column], extra: list[str] = ()) -> DataFrame:
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in schemas.LINK_COLUMNS]
    return df.select(*cols, *[F.col(c) for c in extra])


def reset_newly_started(links: DataFrame, run_at: dt.datetime | str, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Clear the flag where the local date of ``last_fetched_at`` is before the run's local date.

    A same-day rerun keeps the flag; ``updated_at`` is not touched.
    """
    today = local_date_of(run_at, tz)
    stale = local_date(F.col("last_fetched_at"), tz) < F.lit(today)
    flag = F.when(stale, F.lit(False)).otherwise(F.col("billing_newly_started"))
    return _keep_other_columns(links, {"billing_newly_started": flag}, _extra(links))


def _extra(df: DataFrame) -> list[str]:
    return [CHANGE_COL] if CHANGE_COL in df.columns else []


def merge_snapshot(links: DataFrame, snapshot: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """Upsert one sync's snapshot on the link key: relink, refresh or insert.

    * matched and UNLINKED: relink (attributes and status from the snapshot,
      ``unlinked_at`` cleared, ``relinked_at``, ``last_fetched_at`` and
      ``updated_at`` set, ``link_count`` + 1);
    * other match: refresh (attributes and status from the snapshot,
      ``last_fetched_at`` set, ``updated_at`` set only on a null-safe change);
    * snapshot only: insert a new link;
    * state only: unchanged.

    The snapshot must hold one row per link key (see ``validate_snapshots``).
    The result carries a ``_change`` column naming what happened to each row.
    """
    now = ts_lit(run_at)
    s = snapshot.select(
        *schemas.LINK_KEY,
        *[F.col(c).alias(f"_s_{c}") for c in schemas.SNAPSHOT_ATTRIBUTES],
        F.lit(True).alias("_in_s"),
    )
    old = links.select(*schemas.LINK_COLUMNS, F.lit(True).alias("_in_l"))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_l = F.coalesce(F.col("_in_l"), F.lit(False))
    changed = F.greatest(*[~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in schemas.SNAPSHOT_ATTRIBUTES])
    # Name the branch of every row once, then assign each column from it.
    j = old.join(s, schemas.LINK_KEY, "full").select(
        "*",
        F.when(in_s & ~in_l, F.lit(INSERTED))
        .when(in_s & F.coalesce(F.col("status") == schemas.UNLINKED, F.lit(False)), F.lit(RELINKED))
        .when(in_s & changed, F.lit(UPDATED))
        .when(in_s, F.lit(UNCHANGED))
        .otherwise(F.lit(None).cast("string"))
        .alias(CHANGE_COL),
    )
    change = F.col(CHANGE_COL)
    seen = change.isNotNull()
    insert, relink = change == INSERTED, change == RELINKED
    fresh = F.coalesce(insert | relink, F.lit(False))
    new_status = classify_status(F.col("_s_billing_enabled"), F.col("_s_sub_account_open"))
    replaced = {c: F.when(seen, F.col(f"_s_{c}")).otherwise(F.col(c)) for c in schemas.SNAPSHOT_ATTRIBUTES}
    replaced.update(
        {
            "status": F.when(seen, new_status).otherwise(F.col("status")),
            "linked_at": F.when(insert, now).otherwise(F.col("linked_at")),
            "unlinked_at": F.when(fresh, F.lit(None)).otherwise(F.col("unlinked_at")),
            "relinked_at": F.when(relink, now).when(insert, F.lit(None)).otherwise(F.col("relinked_at")),
            "link_count": F.when(relink, F.col("link_count") + 1)
            .when(insert, F.lit(1).cast("long"))
            .otherwise(F.col("link_count")),
            "last_fetched_at": F.when(seen, now).otherwise(F.col("last_fetched_at")),
            "updated_at": F.when(fresh | (change == UPDATED), now).otherwise(F.col("updated_at")),
            "ever_billed": F.when(insert, F.lit(False)).otherwise(F.col("ever_billed")),
            "billing_newly_started": F.when(insert, F.lit(False)).otherwise(F.col("billing_newly_started")),
        }
    )
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in schemas.LINK_COLUMNS]
    return j.select(*cols, change)


def mark_unlinked(links: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """Soft-delete rows not yet UNLINKED whose ``last_fetched_at`` is strictly before the run.

    Not limited to one parent: the snapshot must cover every parent in the state.
    """
    now = ts_lit(run_at)
    gone = (F.col("status") != schemas.UNLINKED) & (F.col("last_fetched_at") < now)
    replaced = {
        "status": F.when(gone, F.lit(schemas.UNLINKED)).otherwise(F.col("status")),
        "unlinked_at": F.when(gone, now).otherwise(F.col("unlinked_at")),
        "updated_at": F.when(gone, now).otherwise(F.col("updated_at")),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in schemas.LINK_COLUMNS]
    if CHANGE_COL in links.columns:
        cols.append(F.when(gone, F.lit(UNLINKED_NOW)).otherwise(F.col(CHANGE_COL)).alias(CHANGE_COL))
    return links.select(*cols)


def billed_history(flat_export: DataFrame) -> DataFrame:
    """Per (project, sub-account) over all export rows: smallest invoice month and net cost, kept when positive.

    The smallest month is that of any row, also one of zero cost, as text.  NULL costs are ignored.
    """
    return _billed(flat_export.groupBy("project_id", "sub_account_id", "invoice_month").agg(F.sum("cost").alias("cost")))


def _billed(months: DataFrame) -> DataFrame:
    """``billed_history`` from costs already summed by month: the text minimum only meets that small table."""
    return (
        months.groupBy("project_id", "sub_account_id")
        .agg(F.min("invoice_month").alias("first_billed_month"), F.sum("cost").alias("total_cost"))
        .filter(F.col("total_cost") > 0)
    )


def history_by_run(flat_export: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """Export history pre-aggregated once for a sequence of runs.

    Each export row is assigned the index of the first run whose timestamp is
    at or after its ``export_time`` (rows exported after the last run are
    dropped), and rows are aggregated per (project, sub-account, invoice month,
    run index).  ``billed_history_as_of`` then rebuilds the history any run saw
    from this small table, so a backfill over many runs scans the export once.
    """
    runs = F.array(*[ts_lit(t) for t in run_times])
    index = F.size(F.filter(runs, lambda t: t < F.col("export_time")))
    rows = flat_export.filter(F.col("export_time") <= ts_lit(run_times[-1]))
    return rows.groupBy("project_id", "sub_account_id", "invoice_month", index.alias("run_index")).agg(F.sum("cost").alias("cost"))


def billed_history_as_of(history_runs: DataFrame, run_index: int) -> DataFrame:
    """``billed_history`` over the export rows that run ``run_index`` could see."""
    return _billed(history_runs.filter(F.col("run_index") <= run_index))


def merge_billed(
    links: DataFrame, history: DataFrame, run_at: dt.datetime | str, raise_flag: bool = True
) -> DataFrame:
    """Latch first billing onto links from ``billed_history``; never inserts or removes rows.

    The match is on (project, sub-account); the parent is ignored.  A first
    match sets ``ever_billed`` and the first month and raises the one-day flag
    unless the link is UNLINKED (``raise_flag=False`` leaves it down, for a
    first deployment).  An already billed link only moves its first month
    earlier.  Both set ``updated_at``.
    """
    now = ts_lit(run_at)
    h = history.select(
        "project_id", "sub_account_id", F.col("first_billed_month").alias("_h_month"), F.lit(True).alias("_in_h")
    )
    j = links.join(h, schemas.COST_KEY, "left")
    in_h = F.coalesce(F.col("_in_h"), F.lit(False))
    first = in_h & ~F.col("ever_billed")
    earlier = in_h & F.col("ever_billed") & F.coalesce(F.col("_h_month") < F.col("first_billed_month"), F.lit(False))
    flag_up = (F.col("status") != schemas.UNLINKED) if raise_flag else F.lit(False)
    replaced = {
        "ever_billed": F.when(first, F.lit(True)).otherwise(F.col("ever_billed")),
        "first_billed_month": F.when(first | earlier, F.col("_h_month")).otherwise(F.col("first_billed_month")),
        "billing_newly_started": F.when(first, flag_up).otherwise(F.col("billing_newly_started")),
        "updated_at": F.when(first | earlier, now).otherwise(F.col("updated_at")),
    }
    return _keep_other_columns(j, replaced, _extra(links))


def daily_run(
    links: DataFrame,
    snapshot: DataFrame,
    history: DataFrame | None,
    run_at: dt.datetime | str,
    tz: str = schemas.DEFAULT_TZ,
    raise_flag: bool = True,
) -> DataFrame:
    """One daily sync with one timestamp: reset, merge, unlink, then latch billing.

    With ``history=None`` (no export configured) the billing latch is skipped
    with a warning.  The result keeps the ``_change`` column.
    """
    state = reset_newly_started(links, run_at, tz)
    state = merge_snapshot(state, snapshot, run_at)
    state = mark_unlinked(state, run_at)
    if history is None:
        log.warning("no billing export configured: billing latch skipped for run %s", run_at)
        return state
    return merge_billed(state, history, run_at, raise_flag)
