"""The built-in digests against a plain-Python rendering of each alert's rows."""

import os

import pytest

from linkledger.plans import alerting, reports

ALERTS = {
    "newly_started": reports.alert_newly_started,
    "zero_cost": reports.alert_zero_cost,
    "never_billed": reports.alert_never_billed,
    "cost_surge": reports.alert_cost_surge,
    "subscription_surge": reports.alert_subscription_surge,
}


def _render(title, rows, columns, limit=50):
    lines = [" | ".join(f"{c}: {row[c]}" for c in columns) for row in rows[:limit]]
    text = f"*{title}*\n```" + "\n".join(lines) + "```"
    if len(rows) > limit:
        text += f"\n_... {len(rows) - limit} more rows_"
    return text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_builtin_digests_render_each_alert(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    titles = {r.name: r.message for r in alerting.landing.read_rules(spark, data_dir).collect()}
    digests = {r.rule: r for r in alerting.builtin_alert_digests(spark, data_dir).collect()}
    for name, job in ALERTS.items():
        result = job(spark, data_dir)
        rows = [r.asDict() for r in result.collect()]
        if not rows:
            assert name not in digests
            continue
        got = digests[name]
        assert got.text == _render(titles[name], rows, result.columns)
        assert (got.result_count, got.truncated) == (len(rows), len(rows) > 50)


def test_alert_run_records_one_message_per_rule_with_rows(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    hits = {r.rule: r for r in alerting.rule_hit_counts(spark, data_dir).collect()}
    outbox = os.path.join(scratch, "outbox")
    first = {r.rule: r for r in alerting.alert_run(spark, data_dir, outbox=outbox).collect()}
    assert set(first) == {name for name, r in hits.items() if r.result_count > 0}
    for name, msg in first.items():
        assert msg.channel == hits[name].channel
        assert msg.result_count == hits[name].result_count
        assert msg.run_at == reports.alert_time(spark, data_dir).replace(tzinfo=None)
    routes = {r.rule_name: r.channel for r in alerting.landing.read_routes(spark, data_dir).collect()}
    rules = {r.name: r for r in alerting.landing.read_rules(spark, data_dir).collect()}
    for name, r in hits.items():
        assert rules[name].enabled
        assert r.channel == routes.get(name, rules[name].channel)
    again = {r.rule for r in alerting.alert_run(spark, data_dir, outbox=outbox).collect()}
    assert again == set(first)
    assert alerting.read_outbox(spark, outbox).count() == len(first)

    assert {r.rule for r in alerting.alert_run(spark, data_dir, outbox=outbox, names=[min(first)]).collect()} == set(first)
    with pytest.raises(ValueError):
        alerting.alert_run(spark, data_dir, outbox=outbox, names=["no such rule"])
