"""User-written alert rules in Spark SQL.

A rule is a read-only Spark SQL query with the placeholders ``{links}`` (the
link state) and ``{export}`` (the billing export) and the named parameter
``:as_of``.  Each enabled rule's result goes to its channel, or to the
channel an override route names for it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.timefn import instant


@dataclass(frozen=True)
class Rule:
    name: str
    query: str
    channel: str | None
    message: str
    enabled: bool = True
    description: str = ""
    schedule: str = ""


def routed_rules(rules: DataFrame, routes: DataFrame) -> list[Rule]:
    """Enabled rules with their delivery channel resolved (an override route wins over the rule's own).

    Rule definitions are configuration, a handful of rows, so they are collected.
    """
    r = rules.alias("r").join(routes.alias("o"), F.col("r.name") == F.col("o.rule_name"), "left")
    rows = (
        r.filter(F.col("r.enabled"))
        .select(
            "r.name",
            "r.query",
            F.coalesce(F.col("o.channel"), F.col("r.channel")).alias("channel"),
            "r.message",
            "r.description",
            "r.schedule",
        )
        .orderBy("name")
        .collect()
    )
    return [Rule(x.name, x.query, x.channel, x.message, True, x.description, x.schedule) for x in rows]


def rule_titles(rules: DataFrame) -> dict[str, str]:
    """Digest title (the rule's message) per rule name."""
    return {r.name: r.message for r in rules.select("name", "message").collect()}


class RuleRunner:
    """Evaluates rules against one link state and one export, as of one instant."""

    def __init__(self, spark: SparkSession, links: DataFrame, export: DataFrame, as_of: dt.datetime | str):
        self.spark = spark
        self.links = links
        self.as_of = instant(as_of)
        self.export = export.filter(F.col("export_time") <= F.lit(self.as_of))

    def _sql(self, text: str) -> DataFrame:
        args = {"as_of": self.as_of} if ":as_of" in text else None
        return self.spark.sql(text, args=args, links=self.links, export=self.export)

    def result(self, rule: Rule) -> DataFrame:
        """The rule's result.  Analysing it as a subquery first rejects anything but a query."""
        self._sql(f"SELECT * FROM (\n{rule.query}\n) AS rule_result")
        return self._sql(rule.query)

    def hit_count(self, rule: Rule) -> DataFrame:
        """One row: rule, channel and the number of result rows (also when zero)."""
        rows = self._sql(f"SELECT * FROM (\n{rule.query}\n) AS rule_result")
        return rows.agg(F.count(F.lit(1)).alias("result_count")).select(
            F.lit(rule.name).alias("rule"), F.lit(rule.channel).cast("string").alias("channel"), "result_count"
        )
