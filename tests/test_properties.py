"""Randomised checks of the keyed operators against plain-Python models."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlake import schema
from meterlake.errors import MergeConflictError
from meterlake.operators import clean, merge

import fixtures as fx

KEYS = st.sampled_from([None, dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)])
MEASURES = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
ROWS = st.lists(st.tuples(KEYS, MEASURES), max_size=6)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, pairs):
    return spark.createDataFrame([(k, v, None, None, None, None) for k, v in pairs], schema.DAILY_SCHEMA)


def _bag(pairs):
    return sorted(pairs, key=repr)


def _merge_model(target, source):
    source_keys = [k for k, _ in source if k is not None]
    matched = {k for k, _ in target if k is not None and k in source_keys}
    if any(source_keys.count(k) > 1 for k in matched):
        return None
    out = []
    for k, v in target:
        if k is not None and k in source_keys:
            out.append(next(s for s in source if s[0] == k))
        else:
            out.append((k, v))
    target_keys = {k for k, _ in target if k is not None}
    out += [(k, v) for k, v in source if k is None or k not in target_keys]
    return out


def _delete_model(target, source_keys):
    if not source_keys:
        return []
    if None in source_keys:
        return list(target)
    return [(k, v) for k, v in target if k is None or k in source_keys]


@SLOW
@given(target=ROWS, source=ROWS)
def test_merge_matches_model(spark, target, source):
    want = _merge_model(target, source)
    t, s = _frame(spark, target), _frame(spark, source)
    if want is None:
        try:
            merge.checked_merge_upsert(t, s, "pickup_date", schema.DAILY_MEASURES)
        except MergeConflictError:
            return
        raise AssertionError("a repeated matched key must fail the merge")
    got = merge.checked_merge_upsert(t, s, "pickup_date", schema.DAILY_MEASURES)
    assert _bag((r.pickup_date, r.total_trips) for r in got.collect()) == _bag(want)


@SLOW
@given(target=ROWS, keys=st.lists(KEYS, max_size=4))
def test_delete_matches_model(spark, target, keys):
    source = spark.createDataFrame([(k,) for k in keys], "pickup_date date")
    got = merge.delete_not_in_source(_frame(spark, target), source, "pickup_date")
    assert _bag((r.pickup_date, r.total_trips) for r in got.collect()) == _bag(_delete_model(target, keys))


POSITIONS = st.lists(
    st.tuples(st.sampled_from(["a.parquet", "b.parquet", "c.parquet"]), st.integers(min_value=0, max_value=9)),
    max_size=14,
)


@SLOW
@given(rows=POSITIONS, n=st.integers(min_value=0, max_value=16))
def test_cap_matches_model(spark, rows, n):
    data = [fx.trip(1, "2021-01-03 10:00:00", None, 1, 1.0, 5.0, 6.0, file=f, row=p) for f, p in rows]
    df = spark.createDataFrame(data, schema.BRONZE_SCHEMA)
    got = sorted((r.source_file, r.file_row) for r in clean.cap_rows_per_month(df, n).collect())
    assert got == sorted(rows)[:n]


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 1.5, float("nan")]), st.integers(0, 5)), max_size=8))
def test_keep_first_matches_model(spark, rows):
    data = [fx.trip(v, "2021-01-03 10:00:00", None, 1, d, 5.0, 6.0, file="f.parquet", row=p) for v, d, p in rows]
    df = spark.createDataFrame(data, schema.BRONZE_SCHEMA)
    got = sorted(((r.VendorID, repr(r.trip_distance), r.file_row) for r in clean.dedup_keep_first(df).collect()), key=repr)
    first: dict = {}
    for v, d, p in rows:
        key = (v, repr(d))
        first[key] = min(first.get(key, p), p)
    assert got == sorted(((v, d, p) for (v, d), p in first.items()), key=repr)
