"""The resolved store equals replaying the writes into a Python dict, for generated write logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators.store import resolve_store

_key = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 61203.0]))
_amount = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 9.99]))
_prob = st.one_of(st.none(), st.floats(0, 1, allow_nan=False))
_write = st.tuples(_key, _amount, _prob, st.sampled_from([0.0, 1.0]), st.sampled_from([None, 0.0, 1.0]), st.integers(0, 5))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_write, max_size=40))
def test_store_matches_dict_replay(spark, writes):
    base = dt.datetime(2026, 3, 2)
    rows = [
        (i, 0, base + dt.timedelta(seconds=ts), t, a, p, y, c)
        for i, (t, a, p, y, c, ts) in enumerate(writes)
    ]
    df = spark.createDataFrame(
        rows,
        "write_id long, batch_id long, write_ts timestamp, time double, amount double, "
        "fraud_probability double, prediction double, clazz double",
    )
    # Apply writes in (write_ts, write_id) order; a later write replaces the row.
    expect = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        if r[3] is not None and r[4] is not None:
            expect[(r[3], r[4])] = (r[5], r[6], r[7])
    got = {(r.time, r.amount): (r.fraud_probability, r.prediction, r.clazz) for r in resolve_store(df).collect()}
    assert got == expect
