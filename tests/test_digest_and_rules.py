"""Digests and user-written rules."""

import pytest
from hypothesis import HealthCheck, Phase, given, settings, strategies as st
from pyspark.sql import functions as F

from linkledger.functions.render import python_float_text
from linkledger.operators.digest import alert_digest
from linkledger.operators.rules import Rule, RuleRunner, routed_rules
from linkledger import schemas
from linkledger.plans.alerting import evaluate_rules
from tests.rows import link, links_df, ts


def test_empty_result_gives_no_digest(spark):
    empty = spark.createDataFrame([], "project_id string, cost double")
    assert alert_digest(empty.orderBy("project_id"), "r", "Title").count() == 0


def test_two_rows_render_python_values(spark):
    df = spark.createDataFrame([("p1", 100.0, True), ("p2", None, False)], "project_id string, cost double, flag boolean")
    r = alert_digest(df.orderBy("project_id"), "r", "Title").first()
    assert r.text == "*Title*\n```project_id: p1 | cost: 100.0 | flag: True\nproject_id: p2 | cost: None | flag: False```"
    assert (r.result_count, r.truncated) == (2, False)


def test_labels_rename_columns_in_the_text(spark):
    df = spark.createDataFrame([("p1",)], "project_id string").orderBy("project_id")
    assert alert_digest(df, "r", "T", labels={"project_id": "プロジェクト"}).first().text == "*T*\n```プロジェクト: p1```"


def test_55_rows_show_the_first_50_and_a_note(spark):
    df = spark.range(55).select(F.format_string("p%02d", "id").alias("project_id"))
    r = alert_digest(df.orderBy(F.col("project_id").desc()), "r", "Title").first()
    lines = r.text.split("\n")
    assert lines[1] == "```project_id: p54"
    assert lines[50] == "project_id: p05```"
    assert lines[51] == "_... 5 more rows_"
    assert (r.result_count, r.truncated) == (55, True)


TRICKY = [0.0, -0.0, 1.0, 100.0, 12345678.9, 1e7, 1e16, 1.5e16, 1e-5, 1e-4, 0.00012345, 0.001, 123.456, 1e22,
          2.5e-10, 6.740789663926805e16, 2.82879384806159e17, -1234567890123.25, 0.1 + 0.2, 5e-324,
          1.7976931348623157e308, float("nan"), float("inf"), -float("inf"), 0.015625, 1e15, 999999.9999999999]


def _texts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r.t for r in df.select(python_float_text(F.col("x")).alias("t")).collect()]


def test_float_text_on_tricky_values(spark):
    assert _texts(spark, TRICKY) == [repr(v) for v in TRICKY]


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.large_base_example])
@given(st.lists(st.floats(width=64), min_size=200, max_size=200))
def test_float_text_is_python_repr(spark, values):
    assert _texts(spark, values) == [repr(v) for v in values]


def test_null_float_prints_none(spark):
    df = spark.createDataFrame([(None,)], "cost double").orderBy("cost")
    assert alert_digest(df, "r", "T").first().text == "*T*\n```cost: None```"


@pytest.mark.parametrize(
    "order, first",
    [("ORDER BY ALL", "a"), ("ORDER BY offset DESC", "c"), ("", "a"), ("ORDER BY size DESC LIMIT 2", "b"), ("ORDER BY -hidden", "c")],
)
def test_digest_follows_the_order_of_the_query(spark, order, first):
    table = spark.createDataFrame([("a", 1, 2, 1), ("b", 1, 3, 2), ("c", 5, 1, 3)], "name string, offset int, size int, hidden int")
    result = spark.sql(f"SELECT name, offset, size FROM {{t}} {order}", t=table)
    digest = alert_digest(result, "r", "T")
    assert digest.first().text.startswith(f"*T*\n```name: {first} ")
    if "hidden" not in order:
        assert "rangepartitioning" not in digest._jdf.queryExecution().executedPlan().toString()


def _runner(spark):
    links = links_df(
        spark,
        link(project_id="b", sub_account_name="Same"),
        link(project_id="a", sub_account_name="Same"),
        link(project_id="c", sub_account_name=None, status="SUB_CLOSED"),
    )
    export = spark.createDataFrame([], schemas.EXPORT)
    return RuleRunner(spark, links, export, ts("2026-10-05 00:00:00"))


def test_rule_digest_breaks_ties_by_every_column(spark):
    runner = _runner(spark)
    rule = Rule("r", "SELECT sub_account_name, project_id FROM {links} WHERE status = 'ACTIVE' ORDER BY sub_account_name", "#c", "T")
    text = alert_digest(runner.result(rule), rule.name, rule.message).first().text
    assert text == "*T*\n```sub_account_name: Same | project_id: a\nsub_account_name: Same | project_id: b```"


def test_rule_parameters_and_placeholders_bind(spark):
    runner = _runner(spark)
    rule = Rule("r", "SELECT count(*) AS n FROM {links} WHERE linked_at < :as_of", "#c", "T")
    assert runner.result(rule).first().n == 3
    assert runner.hit_count(rule).first().result_count == 1


def test_rules_are_read_only(spark):
    runner = _runner(spark)
    with pytest.raises(Exception):
        runner.result(Rule("bad", "DROP TABLE IF EXISTS nothing_here", "#c", "T"))


def test_routes_override_channels_and_disabled_rules_drop(spark):
    rules = spark.createDataFrame(
        [("a", "d", "s", "SELECT 1", "#a", "A", True), ("b", "d", "s", "SELECT 1", None, "B", True),
         ("c", "d", "s", "SELECT 1", "#c", "C", False)],
        schemas.ALERT_RULES,
    )
    routes = spark.createDataFrame([("b", "#b-override"), ("ghost", "#nowhere")], schemas.ALERT_ROUTES)
    got = {r.name: r.channel for r in routed_rules(rules, routes)}
    assert got == {"a": "#a", "b": "#b-override"}


def test_float_udf_travels_by_value(scratch):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from linkledger.functions import render

    path = f"{scratch}/udf.pkl"
    with open(path, "wb") as fh:
        fh.write(cloudpickle.dumps(render._float_repr_udf().func))
    # Load it where the package cannot be imported, as a Python worker might.
    code = (
        "import pickle, sys, pandas as pd; "
        "sys.path = [p for p in sys.path if 'repo' not in p]; "
        f"f = pickle.load(open({path!r}, 'rb')); print(f(pd.Series([1e16, 0.1])).tolist())"
    )
    out = subprocess.run([sys.executable, "-c", code], cwd=scratch, capture_output=True, text=True, timeout=120)
    assert out.stdout.strip() == "['1e+16', '0.1']", out.stderr


def test_digest_order_holds_over_a_persisted_many_partition_sort(spark):
    df = spark.range(1000).repartition(7).select(F.format_string("p%04d", "id").alias("project_id"))
    ordered = df.orderBy(F.col("project_id").desc()).persist()
    try:
        lines = alert_digest(ordered, "r", "T").first().text.split("\n")
    finally:
        ordered.unpersist()
    assert lines[1] == "```project_id: p0999"
    assert lines[2:50] == [f"project_id: p{i:04d}" for i in range(998, 950, -1)]
    assert lines[50] == "project_id: p0950```"


def test_a_broken_rule_does_not_stop_the_others(spark):
    rules = [
        Rule("good", "SELECT project_id FROM {links} ORDER BY ALL", "#c", "Good"),
        Rule("no-such-column", "SELECT nothing FROM {links}", "#c", "Bad"),
        Rule("fails-on-a-row", "SELECT raise_error('made up') FROM {links}", "#c", "Bad"),
        Rule("empty", "SELECT project_id FROM {links} WHERE false", "#c", "Empty"),
    ]
    messages, failed = evaluate_rules(_runner(spark), rules)
    assert messages == [("good", "#c", "*Good*\n```project_id: a\nproject_id: b\nproject_id: c```", 3, False)]
    assert set(failed) == {"no-such-column", "fails-on-a-row"}
