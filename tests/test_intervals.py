"""Interval operators against brute-force pairwise Python on random periods."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reconcilia.operators.intervals import overlap_counts, overlap_reasons, overlap_spans

BASE = dt.date(2024, 1, 1)

periods = st.lists(
    st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(0, 40), st.integers(0, 25)),
    min_size=0,
    max_size=40,
).map(lambda xs: sorted({(k, BASE + dt.timedelta(s), BASE + dt.timedelta(s + n)) for k, s, n in xs}))


def _frame(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, s date, e date") if rows else spark.createDataFrame([], "k string, s date, e date")
    return df.repartition(parts)


def _brute(rows):
    out = {}
    for k, s, e in rows:
        others = [(s2, e2) for k2, s2, e2 in rows if k2 == k and (s2, e2) != (s, e)]
        ov = [(s2, e2) for s2, e2 in others if s <= e2 and s2 <= e]
        within = [1 for s2, e2 in others if s2 <= s and e2 >= e]
        contains = [1 for s2, e2 in others if s <= s2 and e2 <= e]
        reason = "SUB_PERIOD" if within else ("OVERLAP" if ov else None)
        out[(k, s, e)] = (reason, len(ov), len(within), len(contains))
    return out


def _spans(rows):
    out = {}
    for key in {k for k, _, _ in rows}:
        items = sorted((s, e) for k, s, e in rows if k == key)
        groups, cur, reach = [], [], None
        for s, e in items:
            if reach is not None and s > reach:
                groups.append(cur)
                cur = []
            cur.append((s, e))
            reach = e if reach is None else max(reach, e)
        groups.append(cur)
        for g in groups:
            for s, e in g:
                out[(key, s, e)] = (min(x for x, _ in g), max(y for _, y in g), len(g))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods, parts=st.integers(1, 5))
def test_reasons_and_counts_match_pairwise(spark, rows, parts):
    df = _frame(spark, rows, parts)
    want = _brute(rows)
    got_reason = {(r.k, r.s, r.e): r.reason for r in overlap_reasons(df, "k", "s", "e").collect()}
    assert got_reason == {k: v[0] for k, v in want.items()}
    got_counts = {
        (r.k, r.s, r.e): (r.n_overlapping, r.n_within, r.n_containing) for r in overlap_counts(df, "k", "s", "e").collect()
    }
    assert got_counts == {k: v[1:] for k, v in want.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods, parts=st.integers(1, 5))
def test_spans_match_pairwise_chains(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = {(r.k, r.s, r.e): (r.span_start, r.span_end, r.span_size) for r in overlap_spans(df, "k", "s", "e").collect()}
    assert got == _spans(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods, bin_days=st.integers(1, 9), max_bins=st.integers(1, 6))
def test_binned_pairs_match_pairwise(spark, rows, bin_days, max_bins):
    from reconcilia.operators.intervals import binned_overlap_pairs

    df = _frame(spark, rows, 2)
    got = sorted(
        (r.l_k, r.l_s, r.l_e, r.r_s, r.r_e)
        for r in binned_overlap_pairs(df, df, "k", "s", "e", bin_days, max_bins).collect()
    )
    want = sorted(
        (k, s, e, s2, e2) for k, s, e in rows for k2, s2, e2 in rows if k == k2 and s <= e2 and s2 <= e
    )
    assert got == want


def test_hot_key_work_is_bounded_by_its_start_days(spark):
    """A key holding most rows yields one sweep row per distinct start day, not per row."""
    from pyspark.sql import functions as F

    from reconcilia.operators.intervals import start_profile

    # Made-up skew: 20,000 distinct periods of one key over 40 start days, plus a few other keys.
    hot = spark.range(20000).select(
        F.lit("hot").alias("k"),
        F.date_add(F.lit(BASE), (F.col("id") % 40).cast("int")).alias("s"),
        F.date_add(F.lit(BASE), (40 + F.col("id") % 40 + F.floor(F.col("id") / 40)).cast("int")).alias("e"),
    )
    cold = spark.createDataFrame([("a", BASE, BASE + dt.timedelta(3)), ("b", BASE, BASE + dt.timedelta(1))], "k string, s date, e date")
    rows = hot.unionByName(cold)
    prof = start_profile(rows, "k", "s", "e")
    assert prof.where(F.col("k") == "hot").count() == 40
    flagged = overlap_reasons(rows, "k", "s", "e")
    assert flagged.where((F.col("k") == "hot") & F.col("reason").isNull()).count() == 0
    assert flagged.where(F.col("k") != "hot").where(F.col("reason").isNotNull()).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods)
def test_counts_are_the_same_for_keys_with_few_and_with_many_rows(spark, rows):
    counts = lambda few: {(r.k, r.s, r.e): (r.n_overlapping, r.n_within, r.n_containing) for r in overlap_counts(_frame(spark, rows, 2), "k", "s", "e", few=few).collect()}
    expected = {row: found[1:] for row, found in _brute(rows).items()}
    assert counts(8) == expected
    assert counts(0) == expected
