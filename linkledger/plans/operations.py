"""Running the landed days as they are operated: syncs, the monthly close, and each alert on its own day.

Every run works on the state that the runs before it left.  A run that fails
is logged, leaves the state as it was, and stops no other.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import settings
from linkledger.functions.timefn import at_local_hour, local_date_of
from linkledger.operators.rules import Rule, RuleRunner
from linkledger.plans.alerting import deliver, message_of
from linkledger.plans.daily import DailySync
from linkledger.plans.monthly import close_month
from linkledger.sources.runlog import FAILED, FINISHED, RunLog

log = logging.getLogger(__name__)

SYNC_JOB, CLOSE_JOB, ALERT_JOB = "link-collector", "cost-updater", "alert-handler"


@dataclass(frozen=True)
class PlannedRun:
    run_at: dt.datetime
    job: str
    rule: str | None = None


def planned_runs(syncs: list[dt.datetime], alert_days: dict[str, int | None], tz: str = settings.TIME_ZONE) -> list[PlannedRun]:
    """The runs that belong to some landed syncs, in time order.

    The month is closed after the last sync.  ``alert_days`` gives each rule's day of that sync's local month, or
    None for a rule that runs on the morning after every sync.
    """
    if not syncs:
        return []
    last = syncs[-1]
    runs = [PlannedRun(t, SYNC_JOB) for t in syncs]
    runs.append(PlannedRun(at_local_hour(last, settings.MONTHLY_CLOSE_HOUR, tz), CLOSE_JOB))
    for rule, day in alert_days.items():
        shift = None if day is None else dt.timedelta(days=day - local_date_of(last, tz).day)
        mornings = syncs if shift is None else [last + shift]
        runs += [PlannedRun(at_local_hour(t, settings.ALERT_HOUR, tz), ALERT_JOB, rule) for t in mornings]
    return sorted(runs, key=lambda r: (r.run_at, r.job, r.rule or ""))


def operate(sync: DailySync, links: DataFrame, rules: list[Rule], runs: list[PlannedRun]) -> DataFrame:
    """Carry out ``runs`` in order, starting from the state ``links``; returns how each one ended.

    State versions, log records (``run-logs``) and alert messages (``outbox``) are written under the sync's work
    folder.  Runs of rules that are not among ``rules`` are left out.
    """
    spark, by_name = sync.spark, {r.name: r for r in rules}
    logs, outbox = RunLog(spark, f"{sync.work_dir}/run-logs"), f"{sync.work_dir}/outbox"
    for run in runs:
        if run.rule is not None and run.rule not in by_name:
            continue
        try:
            with logs.run(run.job, run_at=run.run_at.isoformat(), rule=run.rule) as found:
                if run.job == SYNC_JOB:
                    links = sync.run_once(links, run.run_at)
                elif run.job == CLOSE_JOB:
                    links = close_month(spark, links, sync.export, run.run_at, sync.work_dir)
                else:
                    message = message_of(RuleRunner(spark, links, sync.export, run.run_at), by_name[run.rule])
                    deliver(spark, [message] if message else [], outbox, run.run_at, [run.rule])
                    found["result_count"] = message.result_count if message else 0
        except Exception as error:  # the run's failure is its outcome; the runs after it go on
            log.error("%s at %s failed: %s", run.rule or run.job, run.run_at.isoformat(), error)
    return run_results(logs.records())


def run_results(logs: DataFrame) -> DataFrame:
    """One row per run that ended: when it was due, its job and rule, how it ended and how many rows its rule returned."""
    facts = F.from_json("payload", "run_at timestamp, rule string, result_count bigint")
    return (
        logs.filter(F.col("message").isin(FINISHED, FAILED))
        .select("batch_name", "message", facts.alias("f"))
        .select(
            "f.run_at", "batch_name", "f.rule",
            F.when(F.col("message") == FINISHED, "finished").otherwise("failed").alias("outcome"),
            "f.result_count",
        )
        .orderBy("run_at", "batch_name", "rule")
    )
