"""A plain-Python model of the daily sync and the monthly close.

It applies the lifecycle rules row by row, the obvious way, so the Spark
jobs can be checked against it on small landed folders.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UTC = dt.timezone.utc
KEY = ("parent_account_id", "sub_account_id", "project_id")
COLUMNS = [
    "parent_account_id", "sub_account_id", "sub_account_name", "project_id", "billing_enabled", "sub_account_open",
    "status", "linked_at", "unlinked_at", "relinked_at", "link_count", "last_fetched_at", "updated_at",
    "prev_month_cost", "cost_currency", "ever_billed", "first_billed_month", "billing_newly_started",
]


def _rows(data_dir, name, columns=None):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=columns).to_pylist()


def _utc(v):
    return None if v is None else v.astimezone(UTC)


def load(data_dir):
    accounts = _rows(data_dir, "billing_accounts")
    projects = _rows(data_dir, "project_billing")
    links = _rows(data_dir, "link_state")
    export = [
        {
            "sub": r["billing_account_id"],
            "project": (r["project"] or {}).get("id"),
            "month": (r["invoice"] or {}).get("month"),
            "cost": r["cost"],
            "currency": r["currency"],
            "export_time": _utc(r["export_time"]),
        }
        for r in _rows(data_dir, "cost_export", ["billing_account_id", "project", "invoice", "cost", "currency", "export_time"])
    ]
    for r in links:
        for c in ("linked_at", "unlinked_at", "relinked_at", "last_fetched_at", "updated_at"):
            r[c] = _utc(r[c])
    for r in accounts + projects:
        r["snapshot_at"] = _utc(r["snapshot_at"])
    return accounts, projects, links, export


def runs(projects):
    return sorted({r["snapshot_at"] for r in projects})


def status_of(enabled, is_open):
    if enabled is False:
        return "BILLING_DISABLED"
    if is_open is False:
        return "SUB_CLOSED"
    return "ACTIVE"


def snapshot(accounts, projects, t, parent):
    acc = {}
    for a in accounts:
        if a["snapshot_at"] == t and a["master_billing_account"] == f"billingAccounts/{parent}":
            acc.setdefault(a["name"], set()).add((a["display_name"], a["open"]))
    rows = set()
    for p in projects:
        if p["snapshot_at"] != t:
            continue
        for display, is_open in acc.get(p["billing_account_name"], ()):
            rows.add((parent, p["billing_account_name"].split("/")[-1], display or None, p["project_id"], p["billing_enabled"], is_open))
    return rows


def history(export, cutoff):
    groups = {}
    for r in export:
        if cutoff is not None and not (r["export_time"] is not None and r["export_time"] <= cutoff):
            continue
        g = groups.setdefault((r["project"], r["sub"]), {"month": None, "cost": None})
        if r["month"] is not None and (g["month"] is None or r["month"] < g["month"]):
            g["month"] = r["month"]
        if r["cost"] is not None:
            g["cost"] = (g["cost"] or 0.0) + r["cost"]
    return {k: g["month"] for k, g in groups.items() if g["cost"] is not None and g["cost"] > 0}


def daily_run(state, snap, hist, t, tz="Asia/Tokyo", raise_flag=True):
    """Apply one run to ``state`` (key -> row dict) in place; returns change counts."""
    zone = ZoneInfo(tz)
    today = t.astimezone(zone).date()
    counts = dict(inserted=0, relinked=0, updated=0, unchanged=0, unlinked=0)
    for r in state.values():
        if r["last_fetched_at"].astimezone(zone).date() < today:
            r["billing_newly_started"] = False
    for parent, sub, name, project, enabled, is_open in snap:
        key = (parent, sub, project)
        new_status = status_of(enabled, is_open)
        old = state.get(key)
        if old is None:
            state[key] = dict(
                parent_account_id=parent, sub_account_id=sub, sub_account_name=name, project_id=project,
                billing_enabled=enabled, sub_account_open=is_open, status=new_status, linked_at=t, unlinked_at=None,
                relinked_at=None, link_count=1, last_fetched_at=t, updated_at=t, prev_month_cost=None,
                cost_currency=None, ever_billed=False, first_billed_month=None, billing_newly_started=False,
            )
            counts["inserted"] += 1
            continue
        changed = (old["sub_account_name"], old["billing_enabled"], old["sub_account_open"]) != (name, enabled, is_open)
        if old["status"] == "UNLINKED":
            old.update(unlinked_at=None, relinked_at=t, link_count=old["link_count"] + 1, updated_at=t)
            counts["relinked"] += 1
        else:
            if changed:
                old["updated_at"] = t
            counts["updated" if changed else "unchanged"] += 1
        old.update(sub_account_name=name, billing_enabled=enabled, sub_account_open=is_open, status=new_status, last_fetched_at=t)
    for r in state.values():
        if r["status"] != "UNLINKED" and r["last_fetched_at"] < t:
            r.update(status="UNLINKED", unlinked_at=t, updated_at=t)
            counts["unlinked"] += 1
    if hist is not None:
        for r in state.values():
            month = hist.get((r["project_id"], r["sub_account_id"]))
            if month is None:
                continue
            if not r["ever_billed"]:
                r.update(ever_billed=True, first_billed_month=month, updated_at=t,
                         billing_newly_started=raise_flag and r["status"] != "UNLINKED")
            elif r["first_billed_month"] is not None and month < r["first_billed_month"]:
                r.update(first_billed_month=month, updated_at=t)
    return counts


def fold(data_dir, start="landed", with_export=True, bootstrap=False, parent="01A7F3-9C2E4B-D05B18"):
    """The state after every landed run, plus per-run change counts and status counts."""
    accounts, projects, links, export = load(data_dir)
    state = {} if start == "empty" else {tuple(r[k] for k in KEY): dict(r) for r in links}
    reports = []
    for i, t in enumerate(runs(projects)):
        snap = snapshot(accounts, projects, t, parent)
        hist = history(export, t) if with_export else None
        counts = daily_run(state, snap, hist, t, raise_flag=not (bootstrap and i == 0))
        counts["project_count"] = len(snap)
        counts["sub_account_count"] = len(
            {a["name"] for a in accounts if a["snapshot_at"] == t and a["master_billing_account"] == f"billingAccounts/{parent}"}
        )
        statuses = {}
        for r in state.values():
            statuses[r["status"]] = statuses.get(r["status"], 0) + 1
        reports.append((t, counts, statuses))
    return state, reports, export, projects


def monthly_close(state, export, run_at):
    """Apply the monthly close to ``state`` in place (no guard)."""
    month_index = run_at.year * 12 + run_at.month - 2
    month = f"{month_index // 12:04d}{month_index % 12 + 1:02d}"
    costs = {}
    for r in export:
        if r["month"] != month or not r["project"] or r["export_time"] is None or r["export_time"] > run_at:
            continue
        g = costs.setdefault((r["project"], r["sub"]), {"cost": None, "currencies": set()})
        if r["cost"] is not None:
            g["cost"] = (g["cost"] or 0.0) + r["cost"]
        g["currencies"].add(r["currency"])
    for r in state.values():
        g = costs.get((r["project_id"], r["sub_account_id"]))
        cost, currency = (g["cost"], min(c for c in g["currencies"] if c is not None)) if g else (0.0, None)
        if (r["prev_month_cost"], r["cost_currency"]) != (cost, currency) or (
            r["prev_month_cost"] is None) != (cost is None):
            r["updated_at"] = run_at
        r["prev_month_cost"], r["cost_currency"] = cost, currency
    return state


def as_rows(state):
    return [tuple(r[c] for c in COLUMNS) for r in state.values()]


def close_time(projects, tz="Asia/Tokyo", hour=3):
    latest = max(r["snapshot_at"] for r in projects)
    day = latest.astimezone(ZoneInfo(tz)).date()
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=ZoneInfo(tz)).astimezone(UTC)


def isclose(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12))
