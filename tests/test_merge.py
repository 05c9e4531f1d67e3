"""Properties of the keyed merge: it equals applying rows one at a time, in any split and partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewright.operators.merge import merge_latest, with_order

COLS = ["a", "b"]
SCHEMA = "k string, t int, r int, a string, b string, present array<string>"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z", None]),          # key, null included
              st.integers(0, 3), st.integers(0, 3),            # file time, row: the apply order
              st.sampled_from(["1", "2", None]), st.sampled_from(["p", "q", None]),
              st.sampled_from([("a",), ("b",), ("a", "b")])),  # columns the row supplies
    min_size=1, max_size=12)


def _sequential(rows):
    """Apply rows in (t, r) order; a row overwrites only the columns it supplies; the order kept is the largest."""
    state = {}
    for k, t, r, a, b, present in sorted(rows, key=lambda x: (x[1], x[2])):
        cur = state.setdefault(k, {"a": None, "b": None, "seen": set()})
        vals = {"a": a, "b": b}
        for c in present:
            cur[c] = vals[c]
            cur["seen"].add(c)
    return Counter((k, v["a"] if "a" in v["seen"] else None, v["b"] if "b" in v["seen"] else None)
                   for k, v in state.items())


def _dedupe_order(rows):
    # Two rows with the same key and order would tie; the feeds never produce that.
    seen, out = set(), []
    for row in rows:
        if (row[0], row[1], row[2]) not in seen:
            seen.add((row[0], row[1], row[2]))
            out.append(row)
    return out


def _frame(spark, rows):
    data = [(k, t, r, a, b, list(p)) for k, t, r, a, b, p in rows]
    return with_order(spark.createDataFrame(data, SCHEMA), "t", "r").drop("t", "r")


def _result(df):
    return Counter((x.k, x.a, x.b) for x in df.select("k", "a", "b").collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 12), parts=st.integers(1, 4))
def test_merge_equals_sequential_application(spark, rows, cut, parts):
    rows = _dedupe_order(rows)
    want = _sequential(rows)
    whole = merge_latest(None, _frame(spark, rows).repartition(parts), ["k"], present_col="present")
    assert _result(whole) == want
    # Any split, applied later part first, reaches the same state.
    first, second = rows[cut:], rows[:cut]
    state = merge_latest(None, _frame(spark, first), ["k"], present_col="present") if first else None
    if second:
        state = merge_latest(state, _frame(spark, second), ["k"], present_col="present")
    assert _result(state) == want
    # Applying the same rows again changes nothing.
    again = merge_latest(whole, _frame(spark, rows), ["k"], present_col="present")
    assert _result(again) == want


def test_columns_keep_their_own_order_over_several_merges(spark):
    # The newest row brings only `a`; a row between the two must still win for `b`.
    old, between, new = (("x", 1, 0, "1", "p", ("a", "b")), ("x", 2, 0, None, "q", ("b",)), ("x", 3, 0, "2", None, ("a",)))
    state = merge_latest(None, _frame(spark, [old, new]), ["k"], present_col="present")
    state = merge_latest(state, _frame(spark, [between]), ["k"], present_col="present")
    assert _result(state) == {("x", "2", "q"): 1}
