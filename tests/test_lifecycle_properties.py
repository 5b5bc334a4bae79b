"""Random snapshot sequences: the Spark lifecycle agrees with the model and keeps its invariants."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings, strategies as st

from linkledger import schemas
from linkledger.operators import lifecycle as lc
from tests import brute
from tests.compare import _norm, same_rows

UTC = dt.timezone.utc
RUNS = [dt.datetime(2026, 9, 27 + d, 17, tzinfo=UTC) for d in range(4)]
KEYS = [("P", f"S{k % 2}", f"p{k}") for k in range(6)]

listing = st.tuples(st.sampled_from(["A", "B", None]), st.booleans(), st.booleans())
run_snapshot = st.dictionaries(st.sampled_from(KEYS), listing, max_size=len(KEYS))
history = st.dictionaries(
    st.sampled_from([(p, s) for _, s, p in KEYS]), st.sampled_from(["202607", "202608", "202609"]), max_size=4
)


def _snapshot_rows(snap):
    return {(p, s, name, proj, en, op) for (p, s, proj), (name, en, op) in snap.items()}


@settings(max_examples=6, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(run_snapshot, history), min_size=len(RUNS), max_size=len(RUNS)))
def test_random_sequences(spark, sequence):
    model: dict = {}
    state = spark.createDataFrame([], schemas.LINKS)
    previous = {}
    for t, (snap, hist) in zip(RUNS, sequence):
        rows = _snapshot_rows(snap)
        brute.daily_run(model, rows, hist, t)
        snapshot = spark.createDataFrame(sorted(rows, key=str), schemas.SNAPSHOT)
        hist_df = spark.createDataFrame(
            [(p, s, m, 1.0) for (p, s), m in hist.items()],
            "project_id string, sub_account_id string, first_billed_month string, total_cost double",
        )
        out = lc.daily_run(state, snapshot, hist_df, t).select(*schemas.LINK_COLUMNS).collect()
        state = spark.createDataFrame(out, schemas.LINKS)
        got = {tuple(r[c] for c in schemas.LINK_KEY): r for r in out}
        assert len(got) == len(out)
        ok, msg = same_rows(
            [tuple(_norm(v) for v in r) for r in out], [tuple(_norm(v) for v in row) for row in brute.as_rows(model)]
        )
        assert ok, msg
        for key, r in got.items():
            assert (r.status == "UNLINKED") == (r.unlinked_at is not None)
            old = previous.get(key)
            if old is not None:
                assert r.link_count >= old.link_count
                assert r.ever_billed >= old.ever_billed
                if old.first_billed_month is not None:
                    assert r.first_billed_month <= old.first_billed_month
        assert set(previous) <= set(got)
        previous = got
