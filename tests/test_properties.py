"""Property tests: operators against brute-force Python on generated rows with NULLs and repeats."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripworks.operators.compare import diff_multisets
from tripworks.operators.dedupe import dedupe_by_key
from tripworks.operators.joins import join_merge_left, join_salted

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 3))
small = st.one_of(st.none(), st.integers(0, 2))


@SETTINGS
@given(fact=st.lists(st.tuples(keys, st.integers(0, 50)), max_size=40),
       dim=st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c"])), max_size=6),
       buckets=st.integers(1, 9))
def test_salted_join_equals_plain_left_join(spark, fact, dim, buckets):
    f = spark.createDataFrame(fact, "k int, v int")
    d = spark.createDataFrame(dim, "k int, d string")
    plain = sorted(map(tuple, join_merge_left(f, d, ["k"]).collect()), key=repr)
    salted = sorted(map(tuple, join_salted(f, d, ["k"], ["v"], buckets, "left", partitions=4).collect()), key=repr)
    assert plain == salted


@SETTINGS
@given(rows=st.lists(st.tuples(small, small, st.integers(1, 3), st.one_of(st.none(), st.integers(0, 4))), max_size=30))
def test_dedupe_keeps_the_lowest_ordered_row(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, p int, d int")
    got = {(r.a, r.b): (r.p, r.d) for r in dedupe_by_key(df, ["a", "b"], ["p", "d"]).collect()}
    want = {}
    for a, b, p, d in rows:
        rank = (p, d is None, d if d is not None else 0)
        if (a, b) not in want or rank < want[(a, b)][0]:
            want[(a, b)] = (rank, (p, d))
    assert got == {k: v[1] for k, v in want.items()}


@SETTINGS
@given(a=st.lists(st.tuples(small, st.sampled_from(["x", "y", None])), max_size=20),
       b=st.lists(st.tuples(small, st.sampled_from(["x", "y", None])), max_size=20))
def test_diff_counts_match_multiset_difference(spark, a, b):
    schema = "i int, s string"
    got = {(r.side, r.i, r.s): r.copies for r in
           diff_multisets(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), None, "a", "b").collect()}
    ca, cb = Counter(a), Counter(b)
    want = {}
    for row in set(ca) | set(cb):
        if ca[row] > cb[row]:
            want[("a", *row)] = ca[row] - cb[row]
        elif cb[row] > ca[row]:
            want[("b", *row)] = cb[row] - ca[row]
    assert got == want
