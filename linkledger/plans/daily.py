"""The daily link sync and its backfill over every landed sync.

A daily run validates its snapshot, then applies reset, merge, unlink and
billing latch with one timestamp and writes the new state once, as a new
committed version.  A backfill folds the landed syncs oldest first.  It stages
and validates the snapshots of its runs in one pass and pre-aggregates the export once per
run window, so each run only joins the previous state with its own staged
snapshot and a small history table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import schemas, settings
from linkledger.functions.timefn import from_micros, instant, latest_instant
from linkledger.operators import lifecycle as lc
from linkledger.plans import sql_fragments as sqlf
from linkledger.operators import snapshot as snap
from linkledger.operators.validation import state_problems
from linkledger.sources import landing, staging
from linkledger.sources.export import flatten_export
from linkledger.sources.export_totals import ExportTotals
from linkledger.sources.state import SYNC, StateStore, empty_links
from linkledger.sources.workspace import new_work_dir

log = logging.getLogger(__name__)


class SnapshotRejected(RuntimeError):
    """A sync's snapshot failed validation; the sync stops before merging it."""


class StateRejected(RuntimeError):
    """A state table failed validation; the sync refuses to resume from it."""


CHANGE_COUNTS = T.StructType(
    [
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("project_count", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("relinked", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("unchanged", T.LongType()),
        T.StructField("unlinked", T.LongType()),
    ]
)


@dataclass
class DailySync:
    """Daily sync over landed listings, with versioned state under ``work_dir``."""

    spark: SparkSession
    accounts: DataFrame
    projects: DataFrame
    export: DataFrame | None
    work_dir: str
    export_path: str | None = None  # the folder that ``export`` reads; its files are then summed once and for all
    parent_id: str = settings.PARENT_ACCOUNT_ID
    tz: str = settings.TIME_ZONE
    reports: list[dict] = field(default_factory=list)

    def __post_init__(self):
        self.store = StateStore(self.spark, f"{self.work_dir}/state")
        self._runs: list[dt.datetime] | None = None
        self._validation: dict[dt.datetime, tuple[int, int, int]] = {}
        self._history: DataFrame | None = None

    @classmethod
    def landed(cls, spark: SparkSession, data_dir: str, work_dir: str | None = None, with_export: bool = True, **kw):
        return cls(
            spark,
            landing.read_accounts(spark, data_dir),
            landing.read_projects(spark, data_dir),
            landing.read_export(spark, data_dir) if with_export else None,
            work_dir or new_work_dir(spark, "daily-sync"),
            **{"export_path": landing.table_path(data_dir, "cost_export") if with_export else None} | kw,
        )

    # -- inputs -----------------------------------------------------------------------------
    def runs(self) -> list[dt.datetime]:
        """Landed sync timestamps, oldest first."""
        if self._runs is None:
            landed = self.projects.select(F.unix_micros("snapshot_at").alias("us")).distinct().collect()
            self._runs = sorted(from_micros(r.us) for r in landed if r.us is not None)
        return self._runs

    @property
    def staging_path(self) -> str:
        return f"{self.work_dir}/snapshots"

    def stage(self, runs: list[dt.datetime] | None = None) -> DataFrame:
        """Validate the snapshots of ``runs`` (default: of every landed sync) and stage those that pass.

        Only the listings of those runs are read, and runs staged before are not staged again.  Returns the
        validation table of all runs seen so far.
        """
        every = runs is None
        new = [t for t in (self.runs() if every else runs) if t not in self._validation]
        if new:
            now = F.col("snapshot_at").isin([F.lit(t) for t in new])
            projects = self.projects.filter(now)
            snapshots = snap.build_snapshots(self.accounts.filter(now), projects, self.parent_id).persist()
            try:
                found = snap.validate_snapshots(snapshots, projects).withColumn("us", F.unix_micros("snapshot_at")).collect()
                checked = {from_micros(r.us): (r.rows, r.null_required, r.duplicate_keys) for r in found}
                good = [F.lit(t) for t, (_, nulls, dups) in checked.items() if nulls == 0 and dups == 0]
                passing = F.col("snapshot_at").isin(good) if good else F.lit(False)
                staging.write_staged(snapshots.filter(passing), self.staging_path, keep_others=not every)
                self._validation |= checked
            finally:
                snapshots.unpersist()
        rows = [(t, *v) for t, v in sorted(self._validation.items())]
        return self.spark.createDataFrame(
            rows, "snapshot_at timestamp, rows long, null_required long, duplicate_keys long"
        )

    def snapshot(self, run_at: dt.datetime) -> DataFrame:
        """The staged snapshot of one run; raises if that run failed validation."""
        self.stage([run_at])
        rows, nulls, dups = self._validation.get(run_at, (0, 0, 0))
        if nulls or dups:
            raise SnapshotRejected(
                f"snapshot of {run_at.isoformat()} rejected: {nulls} rows miss a required field, "
                f"{dups} link keys carry conflicting rows"
            )
        return staging.read_staged(self.spark, self.staging_path, run_at).select(*schemas.SNAPSHOT_COLUMNS)

    def billed_history(self, run_at: dt.datetime) -> DataFrame | None:
        """The billing history run ``run_at`` sees (export rows with ``export_time`` at or before it).

        Billing is aggregated once for all runs of this sync, under the work folder.  With an ``export_path``
        only export files that earlier syncs in this work folder have not summed are read.
        """
        if self.export is None:
            return None
        if self._history is None:
            path = f"{self.work_dir}/history-runs-{uuid.uuid4().hex[:8]}"
            if self.export_path:
                rows = ExportTotals(self.spark, self.export_path, f"{self.work_dir}/export-totals").as_of(self.runs())
            else:
                rows = flatten_export(self.export)
            lc.history_by_run(rows, self.runs()).write.mode("errorifexists").parquet(path)
            self._history = self.spark.read.parquet(path)
        return lc.billed_history_as_of(self._history, self.runs().index(run_at))

    # -- runs -------------------------------------------------------------------------------
    def run_once(self, state: DataFrame, run_at: dt.datetime, raise_flag: bool = True) -> DataFrame:
        """One daily run over ``state``: validate, transform, commit; returns the committed state."""
        run_at = instant(run_at)
        snapshot = self.snapshot(run_at)
        history = self.billed_history(run_at)
        new = lc.daily_run(state, snapshot, history, run_at, self.tz, raise_flag)
        obs = Observation(f"daily-{run_at:%Y%m%d%H%M%S}")
        change = F.col(lc.CHANGE_COL)
        new = new.observe(
            obs,
            *[F.count_if(change == k).alias(k) for k in (lc.INSERTED, lc.RELINKED, lc.UPDATED, lc.UNCHANGED)],
            F.count_if(change == lc.UNLINKED_NOW).alias("unlinked"),
        ).select(*schemas.LINK_COLUMNS)
        counts: dict = {}

        def check() -> None:
            seen = obs.get
            counts.update({k: int(seen.get(k) or 0) for k in ("inserted", "relinked", "updated", "unchanged", "unlinked")})
            merged = counts["inserted"] + counts["relinked"] + counts["updated"] + counts["unchanged"]
            if merged != self._validation[run_at][0]:
                raise SnapshotRejected(
                    f"run {run_at.isoformat()} merged {merged} of {self._validation[run_at][0]} validated rows; not committed"
                )

        committed = self.store.commit(new, run_at, check)
        counts["project_count"] = int(self._validation[run_at][0])
        counts["snapshot_at"] = run_at
        self.reports.append(counts)
        log.info("daily run %s committed: %s", run_at.isoformat(), counts)
        return committed

    def fold(
        self, state: DataFrame, runs: list[dt.datetime] | None = None, bootstrap: bool = False
    ) -> DataFrame:
        """Apply the given runs (default: every landed run) oldest first.

        With ``bootstrap=True`` the first run latches billing without raising
        the newly-started flag, so a first deployment does not report every
        already-billed project as new.
        """
        runs = self.runs() if runs is None else runs
        self.stage(runs)
        for i, run_at in enumerate(runs):
            state = self.run_once(state, run_at, raise_flag=not (bootstrap and i == 0))
        return state

    def resume(self, runs: list[dt.datetime] | None = None) -> DataFrame:
        """Restart from the last committed state and apply only the syncs after the last one committed.

        A monthly close may have committed its state since; the syncs left continue from that.  The committed state is validated first; the sync refuses to resume from a broken table.
        """
        latest = self.store.latest()
        if latest is None:
            raise StateRejected("no committed state to resume from")
        last_run, state = latest
        problems = {r.check: r.violations for r in state_problems(state).collect() if r.violations}
        if problems:
            raise StateRejected(f"committed state of {last_run.isoformat()} fails validation: {problems}")
        runs = self.runs() if runs is None else runs
        last_sync = self.store.last_run(SYNC)
        return self.fold(state, [t for t in runs if last_sync is None or t > last_sync])

    def change_counts(self) -> DataFrame:
        """Per committed run: listed sub-accounts, snapshot rows and how each link changed."""
        counts = self.spark.createDataFrame(
            [
                (r["snapshot_at"], r["project_count"], r["inserted"], r["relinked"], r["updated"], r["unchanged"], r["unlinked"])
                for r in self.reports
            ],
            CHANGE_COUNTS,
        )
        listed = (
            self.accounts.filter(F.col("master_billing_account") == snap.account_name(self.parent_id))
            .groupBy("snapshot_at")
            .agg(F.count_distinct("name").alias("sub_account_count"))
        )
        return counts.join(listed, "snapshot_at", "left").select(
            "snapshot_at",
            F.coalesce(F.col("sub_account_count"), F.lit(0)).cast("long").alias("sub_account_count"),
            "project_count",
            "inserted",
            "relinked",
            "updated",
            "unchanged",
            "unlinked",
        )

    def status_trend(self) -> DataFrame:
        """Links per status after each committed run, read from the versions in one scan."""
        return (
            self.store.versions()
            .groupBy(F.col("run_at").alias("snapshot_at"), "status")
            .agg(F.count(F.lit(1)).alias("link_count"))
        )


# -- jobs over a landed folder -----------------------------------------------------------------


def _sync(spark: SparkSession, data_dir: str, with_export: bool = True) -> DailySync:
    return DailySync.landed(spark, data_dir, with_export=with_export)


def snapshot_status(spark: SparkSession, data_dir: str, run_at: str | None = None) -> DataFrame:
    """The latest sync's snapshot (or that of ``run_at``) with each link's status."""
    accounts, projects = landing.read_accounts(spark, data_dir), landing.read_projects(spark, data_dir)
    if run_at is None:
        run_at = latest_instant(projects, "snapshot_at")
    rows = snap.build_snapshots(accounts, projects, settings.PARENT_ACCOUNT_ID, run_at)
    return snap.with_status(rows.select(*schemas.SNAPSHOT_COLUMNS))


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed sync: snapshot rows, rows missing a required field, conflicting link keys."""
    projects = landing.read_projects(spark, data_dir)
    rows = snap.build_snapshots(landing.read_accounts(spark, data_dir), projects, settings.PARENT_ACCOUNT_ID)
    return snap.validate_snapshots(rows, projects)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed sync after the first: how many links it added and dropped against the sync before."""
    sync = _sync(spark, data_dir, with_export=False)
    snapshots = snap.build_snapshots(sync.accounts, sync.projects, sync.parent_id)
    return snap.snapshot_churn(snapshots, sync.runs()).orderBy("snapshot_at")


def snapshot_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed sync that passes validation; returns the staged rows read back."""
    sync = _sync(spark, data_dir, with_export=False)
    sync.stage()
    return staging.read_staged(spark, sync.staging_path)


def _first_run_parts(spark: SparkSession, data_dir: str):
    sync = _sync(spark, data_dir)
    run_at = sync.runs()[0]
    return sync, run_at, landing.read_links(spark, data_dir)


def reset_newly_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag reset of the first landed sync, applied to the landed state."""
    sync, run_at, links = _first_run_parts(spark, data_dir)
    return lc.reset_newly_started(links, run_at, sync.tz)


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed sync's snapshot merged into the landed state (nothing unlinked yet)."""
    sync, run_at, links = _first_run_parts(spark, data_dir)
    return lc.merge_snapshot(links, sync.snapshot(run_at), run_at).select(*schemas.LINK_COLUMNS)


def mark_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge of the first landed sync followed by unlinking the links it did not list."""
    sync, run_at, links = _first_run_parts(spark, data_dir)
    merged = lc.merge_snapshot(links, sync.snapshot(run_at), run_at)
    return lc.mark_unlinked(merged, run_at).select(*schemas.LINK_COLUMNS)


def merge_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing latched onto the landed state from the export as of the first landed sync."""
    sync, run_at, links = _first_run_parts(spark, data_dir)
    flat = flatten_export(landing.read_export(spark, data_dir)).filter(F.col("export_time") <= F.lit(run_at))
    return lc.merge_billed(links, lc.billed_history(flat), run_at).select(*schemas.LINK_COLUMNS)


def billed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest invoice month and net cost per (project, sub-account) over the whole export, when positive."""
    return lc.billed_history(flatten_export(landing.read_export(spark, data_dir)))


def single_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete daily run (the first landed sync) over the landed state, committed once."""
    sync, run_at, links = _first_run_parts(spark, data_dir)
    return sync.fold(links, [run_at])


def daily_link_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sync folded into the landed state, oldest first; the final committed state."""
    sync = _sync(spark, data_dir)
    return sync.fold(landing.read_links(spark, data_dir))


def daily_sync_restart(spark: SparkSession, data_dir: str, stop_after_runs: int = 4) -> DataFrame:
    """A sync stopped after ``stop_after_runs`` committed runs, then resumed from its last commit."""
    first = _sync(spark, data_dir)
    first.fold(landing.read_links(spark, data_dir), first.runs()[:stop_after_runs])
    restarted = DailySync.landed(spark, data_dir, work_dir=first.work_dir)
    return restarted.resume()


def bootstrap_from_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deployment: every landed sync folded into an empty state, without flagging on the first run."""
    sync = _sync(spark, data_dir)
    return sync.fold(empty_links(spark), bootstrap=True)


def daily_sync_without_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sync folded without a billing export: the lifecycle runs, the billing latch is skipped."""
    sync = _sync(spark, data_dir, with_export=False)
    return sync.fold(landing.read_links(spark, data_dir))


def daily_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per status after each landed sync."""
    sync = _sync(spark, data_dir)
    sync.fold(landing.read_links(spark, data_dir))
    return sync.status_trend()


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed sync: listed sub-accounts and projects, and inserted, relinked, updated, unchanged, unlinked links."""
    sync = _sync(spark, data_dir)
    sync.fold(landing.read_links(spark, data_dir))
    return sync.change_counts()


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

_FIRST_RUN = "(SELECT min(snapshot_at) AS T FROM project_billing)"
_LATEST_RUN = "(SELECT max(snapshot_at) AS T FROM project_billing)"
_SNAP_OF_FIRST = f"(SELECT * EXCLUDE (snapshot_at) FROM ({sqlf.SNAPSHOTS}) WHERE snapshot_at = (SELECT T FROM {_FIRST_RUN}))"

SNAPSHOT_STATUS_SQL = f"""
SELECT parent_account_id, sub_account_id, sub_account_name, project_id, billing_enabled, sub_account_open,
       {sqlf.STATUS_RULE} AS status
FROM ({sqlf.SNAPSHOTS}) WHERE snapshot_at = (SELECT T FROM {_LATEST_RUN})
"""

SNAPSHOT_VALIDATION_SQL = f"""
WITH per_key AS (
  SELECT snapshot_at, parent_account_id, sub_account_id, project_id, count(*) AS n,
         count(*) FILTER (WHERE parent_account_id IS NULL OR sub_account_id IS NULL OR project_id IS NULL
                          OR billing_enabled IS NULL OR sub_account_open IS NULL) AS nulls
  FROM ({sqlf.SNAPSHOTS}) GROUP BY ALL
), runs AS (SELECT DISTINCT snapshot_at FROM project_billing)
SELECT r.snapshot_at, coalesce(sum(k.n), 0)::BIGINT AS rows, coalesce(sum(k.nulls), 0)::BIGINT AS null_required,
       count(*) FILTER (WHERE k.n > 1)::BIGINT AS duplicate_keys
FROM runs r LEFT JOIN per_key k USING (snapshot_at) GROUP BY r.snapshot_at
"""

SNAPSHOT_STAGING_SQL = f"""
SELECT s.* FROM ({sqlf.SNAPSHOTS}) s
JOIN ({SNAPSHOT_VALIDATION_SQL}) v USING (snapshot_at)
WHERE v.null_required = 0 AND v.duplicate_keys = 0
"""

SNAPSHOT_CHURN_SQL = f"""
WITH v AS ({SNAPSHOT_VALIDATION_SQL}),
runs AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) - 1 AS run_no FROM v),
k AS (SELECT DISTINCT r.run_no, s.parent_account_id, s.sub_account_id, s.project_id
      FROM ({sqlf.SNAPSHOTS}) s JOIN runs r USING (snapshot_at)),
pairs AS (
  SELECT coalesce(n.run_no, b.run_no + 1) AS run_no, n.run_no IS NOT NULL AS now, b.run_no IS NOT NULL AS before
  FROM k n FULL OUTER JOIN k b
    ON n.run_no = b.run_no + 1 AND n.parent_account_id = b.parent_account_id
   AND n.sub_account_id = b.sub_account_id AND n.project_id = b.project_id
),
c AS (
  SELECT run_no, count(*) FILTER (WHERE now) AS listed, count(*) FILTER (WHERE before) AS previous,
         count(*) FILTER (WHERE now AND NOT before) AS added, count(*) FILTER (WHERE before AND NOT now) AS dropped
  FROM pairs GROUP BY run_no
)
SELECT r.snapshot_at, coalesce(c.listed, 0) AS listed, coalesce(c.previous, 0) AS previous,
       coalesce(c.added, 0) AS added, coalesce(c.dropped, 0) AS dropped,
       CASE WHEN coalesce(c.previous, 0) = 0 THEN NULL ELSE coalesce(c.dropped, 0) / c.previous END AS dropped_share
FROM runs r LEFT JOIN c USING (run_no) WHERE r.run_no >= 1 ORDER BY r.snapshot_at
"""

RESET_NEWLY_STARTED_SQL = f"SELECT {sqlf.LINK_COLUMNS} FROM ({sqlf.reset('link_state', _FIRST_RUN)})"

MERGE_SNAPSHOT_SQL = f"SELECT {sqlf.LINK_COLUMNS} FROM ({sqlf.merge('link_state', _SNAP_OF_FIRST, _FIRST_RUN)})"

MARK_UNLINKED_SQL = f"""
SELECT {sqlf.LINK_COLUMNS} FROM ({sqlf.unlink(f"({sqlf.merge('link_state', _SNAP_OF_FIRST, _FIRST_RUN)})", _FIRST_RUN)})
"""

BILLED_HISTORY_SQL = sqlf.billed_history(None)

MERGE_BILLED_SQL = f"""
SELECT {sqlf.LINK_COLUMNS} FROM ({sqlf.latch('link_state', sqlf.billed_history(_FIRST_RUN), _FIRST_RUN)})
"""

SINGLE_DAILY_RUN_SQL = f"""
WITH reset AS ({sqlf.reset('link_state', _FIRST_RUN)}),
merged AS ({sqlf.merge('reset', _SNAP_OF_FIRST, _FIRST_RUN)}),
unlinked AS ({sqlf.unlink('merged', _FIRST_RUN)}),
latched AS ({sqlf.latch('unlinked', sqlf.billed_history(_FIRST_RUN), _FIRST_RUN)})
SELECT {sqlf.LINK_COLUMNS} FROM latched
"""
