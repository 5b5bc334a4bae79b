"""Alert jobs: evaluate rules, render digests, record outgoing messages.

The alert time defaults to the alert hour after the latest landed sync.  The
state is the landed link state and the export is cut at the alert time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import settings
from linkledger.functions.timefn import instant
from linkledger.operators import alerts
from linkledger.operators.digest import DIGEST, alert_digest, union_all
from linkledger.operators.rules import Rule, RuleRunner, routed_rules, rule_titles
from linkledger.plans import sql_fragments as sqlf
from linkledger.plans.reports import alert_time
from linkledger.sources import landing
from linkledger.sources.state import missing_path
from linkledger.sources.outbox import read_outbox, write_outbox
from linkledger.sources.workspace import new_work_dir, shared_root

log = logging.getLogger(__name__)

HIT_COUNTS = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("result_count", T.LongType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)

# Built-in alerts by rule name: the digest of each uses the title of the rule of that name.
BUILTIN_ALERTS = ["newly_started", "zero_cost", "never_billed", "cost_surge", "subscription_surge"]


def _runner(spark: SparkSession, data_dir: str, as_of: dt.datetime | None) -> RuleRunner:
    as_of = instant(as_of) if as_of is not None else alert_time(spark, data_dir)
    return RuleRunner(spark, landing.read_links(spark, data_dir), landing.read_export(spark, data_dir), as_of)


def builtin_results(links: DataFrame, surge_totals: DataFrame, tz: str = settings.TIME_ZONE) -> dict:
    """The five built-in alerts, each already in digest order; both surges come from ``surge_totals``."""
    return {
        "newly_started": alerts.alert_newly_started(links, tz),
        "zero_cost": alerts.alert_zero_cost(links, tz),
        "never_billed": alerts.alert_never_billed(links, tz),
        "cost_surge": alerts.cost_surge_from(surge_totals, links),
        "subscription_surge": alerts.subscription_surge_from(surge_totals),
    }


def rule_hit_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per enabled rule: its channel after routing and how many rows it returned (NULL if it failed)."""
    runner = _runner(spark, data_dir, as_of)
    rows = []
    for rule in routed_rules(landing.read_rules(spark, data_dir), landing.read_routes(spark, data_dir)):
        try:
            count = runner.hit_count(rule).first().result_count
        except PySparkException as error:
            log.error("alert rule %s failed: %s", rule.name, error)
            count = None
        rows.append((rule.name, rule.channel, count))
    return spark.createDataFrame(rows, HIT_COUNTS)


def never_billed_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-billed alert as a chat digest titled by the rule of that name."""
    title = rule_titles(landing.read_rules(spark, data_dir)).get("never_billed", "never_billed")
    return alert_digest(alerts.alert_never_billed(landing.read_links(spark, data_dir)), "never_billed", title)


def builtin_alert_digests(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The five built-in alerts evaluated together, one digest per alert with rows."""
    as_of = instant(as_of) if as_of is not None else alert_time(spark, data_dir)
    titles = rule_titles(landing.read_rules(spark, data_dir))
    links, export = landing.read_links(spark, data_dir), landing.read_export(spark, data_dir)
    # Both surges come from one pass over the export. Only the keys that surged are written to the shared
    # checkpoint folder: each digest then reads its small result twice (top rows and count) from there.
    shared_root(spark)
    totals = alerts.surge_totals(export, as_of).filter(alerts.surged()).checkpoint(eager=True)
    results = builtin_results(links, totals)
    frames = [alert_digest(df, name, titles.get(name, name)) for name, df in results.items()]
    return union_all(frames, DIGEST, spark)


def message_of(runner: RuleRunner, rule: Rule) -> Row | None:
    """The outgoing message of one rule, with at most ``settings.DIGEST_ROWS`` lines, or None if it returned no rows."""
    digest = alert_digest(runner.result(rule), rule.name, rule.message).first()
    if digest is None:
        return None
    return Row(
        rule=rule.name, channel=rule.channel, text=digest.text, result_count=digest.result_count, truncated=digest.truncated
    )


def evaluate_rules(runner: RuleRunner, rules: list[Rule]) -> tuple[list[Row], dict[str, str]]:
    """Outgoing messages of the rules that returned rows, and the errors of those that failed, by rule name.

    Each rule runs by itself, so a broken one doesn't keep the others from being delivered.
    """
    messages, failed = [], {}
    for rule in rules:
        try:
            message = message_of(runner, rule)
        except PySparkException as error:
            log.error("alert rule %s failed: %s", rule.name, error)
            failed[rule.name] = str(error)
            continue
        if message:
            messages.append(message)
    return messages, failed


def deliver(spark: SparkSession, messages: list[Row], outbox: str, run_at: dt.datetime, names: list[str]) -> None:
    """Record the messages that the rules ``names`` sent at ``run_at``; what the outbox holds of other rules stays."""
    kept = [r for r in _sent(spark, outbox, run_at) if r.rule not in names]
    write_outbox(spark.createDataFrame([*messages, *kept] or [(None,) * 5], MESSAGE), outbox, run_at)


def alert_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    outbox: str | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Evaluate the enabled rules and record one outgoing message per rule with rows; returns the run's outbox.

    With ``names`` only those rules run, and messages that the run's outbox holds of other rules stay.
    """
    runner = _runner(spark, data_dir, as_of)
    outbox = outbox or new_work_dir(spark, "outbox")
    rules = routed_rules(landing.read_rules(spark, data_dir), landing.read_routes(spark, data_dir))
    if unknown := set(names or ()) - {r.name for r in rules}:
        raise ValueError(f"no enabled rule of that name: {sorted(unknown)}")
    messages, _ = evaluate_rules(runner, [r for r in rules if names is None or r.name in names])
    if names is None:
        write_outbox(spark.createDataFrame(messages or [(None,) * 5], MESSAGE), outbox, runner.as_of)
    else:
        deliver(spark, messages, outbox, runner.as_of, names)
    return read_outbox(spark, outbox, runner.as_of)


def _sent(spark: SparkSession, outbox: str, run_at: dt.datetime) -> list:
    """The messages that a run's outbox holds already: one for each rule at most."""
    try:
        return read_outbox(spark, outbox, run_at).select(*MESSAGE.fieldNames()).collect()
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return []


# -- reference SQL (DuckDB, over the landed tables as views) ------------------------------------

NEVER_BILLED_DIGEST_SQL = f"""
WITH r AS (
  SELECT sub_account_name, project_id, {sqlf.local_day('linked_at')} AS linked_date, linked_at
  FROM link_state WHERE status = 'ACTIVE' AND NOT ever_billed
), o AS (
  SELECT *, row_number() OVER (ORDER BY linked_at, sub_account_name NULLS FIRST, project_id) AS rn FROM r
), n AS (SELECT count(*) AS c FROM r)
SELECT 'never_billed' AS rule,
       '*' || (SELECT message FROM alert_rules WHERE name = 'never_billed') || '*' || chr(10) || '```'
       || string_agg('sub_account_name: ' || coalesce(sub_account_name, 'None') || ' | project_id: '
                     || coalesce(project_id, 'None') || ' | linked_date: ' || coalesce(linked_date, 'None'),
                     chr(10) ORDER BY rn)
       || '```'
       || CASE WHEN (SELECT c FROM n) > 50 THEN chr(10) || '_... ' || ((SELECT c FROM n) - 50)::VARCHAR || ' more rows_'
               ELSE '' END AS text,
       (SELECT c FROM n) AS result_count,
       (SELECT c FROM n) > 50 AS truncated
FROM o WHERE rn <= 50
HAVING count(*) > 0
"""
