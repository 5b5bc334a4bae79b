"""Runs in operating order: their calendar, what a failure leaves behind, and what is logged."""

import json
import os
from linkledger.plans.daily import DailySync
from linkledger.plans.operations import planned_runs
from linkledger.sources import landing
from linkledger.sources.outbox import read_outbox
from tests.rows import ts


def test_alerts_run_on_their_day_and_the_close_after_the_last_sync():
    """Syncs at 02:00 on 4 and 5 May in Tokyo."""
    syncs = [ts("2027-05-03 17:00:00"), ts("2027-05-04 17:00:00")]
    got = [(f"{r.run_at:%d %H}", r.job, r.rule) for r in planned_runs(syncs, {"daily": None, "second": 2, "eighth": 8}, "Asia/Tokyo")]
    assert got == [
        ("02 00", "alert-handler", "second"),
        ("03 17", "link-collector", None),
        ("04 00", "alert-handler", "daily"),
        ("04 17", "link-collector", None),
        ("04 18", "cost-updater", None),
        ("05 00", "alert-handler", "daily"),
        ("08 00", "alert-handler", "eighth"),
    ]
    assert planned_runs([], {"daily": None}) == []
