"""Monthly cost, guard and alert cases on hand-built rows."""

import datetime as dt

import os

import pytest

from linkledger.functions.timefn import previous_month
from linkledger.operators import alerts, cost
from linkledger.plans.monthly import CoverageGuardTripped, NullCostTotal, close_month
from linkledger.sources.export import flatten_export
from tests.rows import export_df, link, links_df, ts

T_EXPORT = ts("2026-10-01 00:00:00")


@pytest.mark.parametrize(
    "run_at, zone, month",
    [
        ("2028-02-29 23:59:59", "UTC", "202801"),  # the last second of a leap February
        ("2028-03-01 00:00:00", "UTC", "202802"),
        ("2028-02-29 15:00:00", "Asia/Tokyo", "202802"),  # already March there
        ("2027-01-01 00:00:00", "UTC", "202612"),
        ("2027-01-01 00:00:00", "America/Los_Angeles", "202611"),
    ],
)
def test_previous_month_is_judged_in_its_zone(run_at, zone, month):
    assert previous_month(ts(run_at), zone) == month


COSTS = "project_id string, sub_account_id string, prev_month_cost double, cost_currency string, currency_count long"


def test_monthly_cost_adds_up_a_month_as_it_stood_at_the_close(spark):
    close = ts("2027-05-04 18:00:00")
    late = close + dt.timedelta(seconds=1)
    rows = [
        *(("S7", "shop", "202704", 0.25, c, close, None) for c in ("USD", "EUR", "JPY", "EUR")),
        ("S7", "shop", "202704", -2.0, "JPY", close, None),
        ("S8", "shop", "202704", None, "USD", close, None),
        ("S8", "shop", "202704", 0.5, "USD", close, None),
        ("S8", "shop", "202704", 64.0, "USD", late, None),
        ("S8", "shop", "202705", 32.0, "USD", close, None),
        *(("S8", nobody, "202704", 16.0, "EUR", close, None) for nobody in (None, "", ...)),
    ]
    costs = cost.monthly_cost(flatten_export(export_df(spark, rows)), "202704", close)
    got = {(r.project_id, r.sub_account_id): (r.prev_month_cost, r.cost_currency, r.currency_count) for r in costs.collect()}
    assert got == {("shop", "S7"): (-1.0, "EUR", 3), ("shop", "S8"): (0.5, "USD", 1)}
    assert [r.sub_account_id for r in cost.multi_currency_groups(costs).collect()] == ["S7"]


def test_one_matching_link_among_many_satisfies_the_guard(spark):
    links = links_df(spark, *[link(project_id=f"web-{i}", sub_account_id=f"S{i % 3}") for i in range(40)])
    strangers = [("web-1", "S2", 1.0, "EUR", 1), ("other", "S1", 2.0, "EUR", 1)]  # the right project, but elsewhere
    one = [("web-39", "S0", 0.0, "EUR", 1)]
    for rows, matched in ((strangers, 0), (strangers + one, 1)):
        cov = cost.cost_coverage(links, spark.createDataFrame(rows, COSTS)).first()
        assert (cov.link_count, cov.cost_count, cov.matched_count) == (40, len(rows), matched)
        assert cost.guard_trips(cov.link_count, cov.matched_count) is (matched == 0)
    assert not cost.guard_trips(0, 0)


def test_close_checks_before_it_writes(spark, scratch, caplog):
    at = ts("2027-05-04 18:00:00")
    links = links_df(spark, link(project_id="shop", sub_account_id="S7"))
    foreign = export_df(spark, [("S9", "shop", "202704", 5.0, "EUR", at, None)])
    with pytest.raises(CoverageGuardTripped):
        close_month(spark, links, foreign, at, f"{scratch}/guard")
    unpriced = export_df(spark, [("S7", "shop", "202704", None, "EUR", at, None)])
    with pytest.raises(NullCostTotal):
        close_month(spark, links, unpriced, at, f"{scratch}/guard")
    assert os.listdir(scratch) == []
    mixed = export_df(spark, [("S7", "shop", "202704", 5.0, c, at, None) for c in ("EUR", "USD")])
    with caplog.at_level("WARNING"):
        assert close_month(spark, links, mixed, at, f"{scratch}/close").first().prev_month_cost == 10.0
    assert "1 cost groups mix currencies" in caplog.text


def test_coverage_counts_pairs_across_parents(spark):
    links = links_df(spark, link(parent_account_id="P1"), link(parent_account_id="P2"))
    costs = spark.createDataFrame([("p1", "S1", 1.0, "JPY", 1)], "project_id string, sub_account_id string, prev_month_cost double, cost_currency string, currency_count long")
    cov = cost.cost_coverage(links, costs).first()
    assert (cov.link_count, cov.cost_count, cov.matched_count) == (2, 1, 2)


def test_merge_monthly_cost_zero_fills_and_moves_updated_at_on_change(spark):
    t = ts("2026-10-04 18:00:00")
    links = links_df(
        spark,
        link(project_id="same", prev_month_cost=5.0, cost_currency="JPY"),
        link(project_id="new", prev_month_cost=None, cost_currency=None),
        link(project_id="gone", prev_month_cost=None, cost_currency=None, status="UNLINKED"),
        link(project_id="zero", prev_month_cost=0.0, cost_currency=None),
    )
    costs = spark.createDataFrame(
        [("same", "S1", 5.0, "JPY", 1), ("new", "S1", 3.0, "USD", 1)],
        "project_id string, sub_account_id string, prev_month_cost double, cost_currency string, currency_count long",
    )
    got = {r.project_id: r for r in cost.merge_monthly_cost(links, costs, t).collect()}
    kept, moved = ts("2026-01-01 00:00:00").replace(tzinfo=None), t.replace(tzinfo=None)
    assert (got["same"].prev_month_cost, got["same"].updated_at) == (5.0, kept)
    assert (got["new"].prev_month_cost, got["new"].cost_currency, got["new"].updated_at) == (3.0, "USD", moved)
    assert (got["gone"].prev_month_cost, got["gone"].cost_currency, got["gone"].updated_at) == (0.0, None, moved)
    assert (got["zero"].prev_month_cost, got["zero"].updated_at) == (0.0, kept)


def test_zero_cost_alert_reports_only_exact_zero(spark):
    links = links_df(
        spark,
        link(project_id="null", prev_month_cost=None),
        link(project_id="zero", prev_month_cost=0.0),
        link(project_id="negative", prev_month_cost=-1.0),
        link(project_id="closed", prev_month_cost=0.0, status="SUB_CLOSED"),
    )
    assert [r.project_id for r in alerts.alert_zero_cost(links).collect()] == ["zero"]


def test_cost_surge_is_strictly_above_ratio(spark):
    as_of = ts("2026-10-05 00:00:00")
    rows = []
    for project, (before, after) in {"p130": (100.0, 130.0), "p131": (100.0, 131.0), "p0": (0.0, 50.0)}.items():
        rows.append(("S1", project, "202608", before, "JPY", T_EXPORT, None))
        rows.append(("S1", project, "202609", after, "JPY", T_EXPORT, None))
    rows.append(("S1", "pnone", "202609", 50.0, "JPY", T_EXPORT, None))
    links = links_df(spark, *[link(project_id=p) for p in ("p130", "p131", "p0", "pnone")])
    got = alerts.alert_cost_surge(links, export_df(spark, rows), as_of).collect()
    assert [(r.project_id, r.prev2_cost, r.prev_cost, r.growth_pct) for r in got] == [("p131", 100.0, 131.0, 31.0)]


def test_subscription_surge_ignores_null_service(spark):
    as_of = ts("2026-10-05 00:00:00")
    rows = [
        ("S1", None, "202608", 100.0, "JPY", T_EXPORT, None),
        ("S1", None, "202609", 200.0, "JPY", T_EXPORT, None),
        ("S1", "", "202608", 100.0, "JPY", T_EXPORT, "Support"),
        ("S1", "", "202609", 200.0, "JPY", T_EXPORT, "Support"),
    ]
    got = alerts.alert_subscription_surge(export_df(spark, rows), as_of).collect()
    assert [(r.service_name, r.growth_pct) for r in got] == [("Support", 100.0)]


def test_surge_months_follow_the_local_calendar():
    # 2026-09-30 16:00 UTC is already October 1st in Tokyo.
    assert alerts.surge_months(ts("2026-09-30 16:00:00")) == ("202608", "202609")
    assert alerts.surge_months(ts("2026-09-30 14:00:00")) == ("202607", "202608")


def test_shared_surge_totals_match_the_separate_alerts(spark):
    as_of = ts("2026-10-05 00:00:00")
    rows = []
    for project, service, before, after in [
        ("p1", "Compute", 100.0, 200.0), ("", "Support", 10.0, 30.0), (None, "Support", 5.0, 5.0),
        (..., "Maps", 1.0, 9.0), (None, None, 1.0, 9.0), ("p2", None, 50.0, 60.0),
    ]:
        rows.append(("S1", project, "202608", before, "JPY", T_EXPORT, service))
        rows.append(("S1", project, "202609", after, "JPY", T_EXPORT, service))
    export = export_df(spark, rows)
    links = links_df(spark, link(project_id="p1"), link(project_id=""), link(project_id="p2"))
    totals = alerts.surge_totals(export, as_of)
    assert alerts.cost_surge_from(totals, links).collect() == alerts.alert_cost_surge(links, export, as_of).collect()
    assert alerts.subscription_surge_from(totals).collect() == alerts.alert_subscription_surge(export, as_of).collect()
    assert {r.project_id for r in alerts.cost_surge_from(totals, links).collect()} == {"p1", ""}
    assert [(r.service_name, r.prev2_cost, r.prev_cost) for r in alerts.subscription_surge_from(totals).collect()] == [
        ("Maps", 1.0, 9.0), ("Support", 15.0, 35.0)
    ]


def test_late_share_counts_rows_exported_after_the_close(spark):
    close = ts("2026-10-04 18:00:00")  # 03:00 in Tokyo on the 5th of the next month
    just_after = close + dt.timedelta(microseconds=1)
    rows = [
        ("S1", "p1", "202609", 4.0, "JPY", close, None),
        ("S1", "p1", "202609", 6.0, "JPY", just_after, None),
        ("S1", None, "202609", None, "JPY", just_after, None),
        ("S1", "p1", "2026-9", 1.0, "JPY", just_after, None),
    ]
    got = cost.late_export_share(flatten_export(export_df(spark, rows)), "Asia/Tokyo").collect()
    odd, r = got  # in order of the month's text
    assert (odd.invoice_month, odd.close_at, odd.row_count, odd.total_cost, odd.late_rows, odd.late_cost, odd.late_row_share) == (
        "2026-9", None, 1, 1.0, None, None, None
    )
    assert (r.invoice_month, r.close_at, r.row_count, r.total_cost, r.late_rows, r.late_cost) == (
        "202609", close.replace(tzinfo=None), 3, 10.0, 2, 6.0
    )
    assert r.late_row_share == 2 / 3


def test_unlinked_links_still_billed_for_later_usage(spark):
    left = ts("2026-09-20 17:00:00")
    gone = dict(status="UNLINKED", unlinked_at=left)
    links = links_df(spark, *[link(project_id=p, **gone) for p in ("used", "settled", "refunded", "quiet")], link(project_id="live"))
    before, after = left - dt.timedelta(hours=1), left + dt.timedelta(hours=1)
    rows = [("used", before, 9.0), ("used", after, 2.5), ("settled", before, 4.0), ("refunded", after, 1.0), ("refunded", after, -1.0), ("live", after, 3.0)]
    export = spark.createDataFrame(
        [("S1", p, "202609", c, "JPY", at, T_EXPORT) for p, at, c in rows],
        "sub_account_id string, project_id string, invoice_month string, cost double, currency string, usage_start_time timestamp, export_time timestamp",
    )
    got = cost.unlinked_still_billed(links, export, "202609", T_EXPORT).collect()
    assert [(r.project_id, r.last_month_cost, r.cost_currency) for r in got] == [("used", 2.5, "JPY")]


def test_unmatched_cost_lists_charges_that_no_one_knows(spark):
    costs = spark.createDataFrame([("a", "S1", 1.0, "EUR", 1), ("a", "S2", 2.0, "EUR", 1), ("b", "S2", 0.0, "EUR", 1)], COSTS)
    got = cost.unmatched_cost(links_df(spark, link(project_id="a", sub_account_id="S1")), costs).collect()
    assert [(r.project_id, r.sub_account_id) for r in got] == [("a", "S2")]


def test_restatement_shows_what_a_close_missed(spark):
    """The May 2027 close in Tokyo runs on 4 June, 18:00 UTC; June is still open."""
    close = ts("2027-06-04 18:00:00")
    late = close + dt.timedelta(seconds=1)
    rows = [
        ("S1", "web", "202705", 8.0, "USD", close, None),
        ("S1", "web", "202705", 0.5, "USD", late, None),
        ("S1", "app", "202705", 2.0, "USD", close, None),
        ("S1", "app", "202705", 1.0, "USD", late, None),
        ("S1", "app", "202705", -1.0, "USD", late, None),  # charged and credited again
        ("S2", "web", "202705", 64.0, "USD", late, None),  # no link has this pair
        ("S1", "web", "202706", 4.0, "USD", close, None),
        ("S1", "web", "no month", 4.0, "USD", close, None),
    ]
    links = links_df(spark, link(project_id="web"), link(project_id="web", parent_account_id="Q"), link(project_id="app"))
    got = cost.cost_restatement(links, flatten_export(export_df(spark, rows)), late, "Asia/Tokyo").collect()
    # Both links on "web" carry its cost; "app" ends where it was.
    assert [tuple(r)[3:] for r in got] == [(18.0, 19.0, 1.0, 2)]
    assert (got[0].invoice_month, got[0].currency) == ("202705", "USD")


def test_restatement_leaves_out_links_made_after_the_close(spark):
    rows = [("S1", "web", "202705", 8.0, "USD", ts("2027-05-20 00:00:00"), None)]
    late = links_df(spark, link(project_id="web", linked_at=ts("2027-06-04 18:00:01")))
    assert not cost.cost_restatement(late, flatten_export(export_df(spark, rows)), ts("2027-07-01 00:00:00"), "Asia/Tokyo").collect()
