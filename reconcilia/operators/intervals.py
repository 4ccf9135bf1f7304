"""Interval operators over closed day ranges, grouped by a key.

Two periods ``[s1, e1]`` and ``[s2, e2]`` of the same key overlap when
``s1 <= e2 and s2 <= e1``: sharing one end day counts, adjacent days do not.

The naive way to compare periods is a self-join on the key with a range
condition, which is quadratic in the rows of a key; one busy key (a shared
account holding a tenth of all rows) then turns into a single enormous task.
The operators below never pair rows.  They first aggregate rows per
``(key, start day)`` (or per ``(key, day value)``), so every window partition
holds at most one row per distinct day of one key - a bound set by the date
range, not by the data volume - and join the small per-day results back on
``(key, start)``, which spreads a hot key over its distinct start days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def start_profile(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``(key, start)``: rows, greatest end, and the sweep values.

    ``_reach_before`` is the greatest end among rows of the key with an earlier
    start; ``_next_start`` is the next greater start of the key.  ``_first_end_same_start``
    is the smallest end of the start.  Each window partition holds the distinct start days of one key.
    """
    w = Window.partitionBy(key).orderBy(start)
    return (
        df.groupBy(key, start)
        .agg(F.count(F.lit(1)).alias("_n_same_start"), F.min(end).alias("_first_end_same_start"), F.max(end).alias("_end_same_start"))
        .select(
            key,
            start,
            "_n_same_start",
            "_first_end_same_start",
            "_end_same_start",
            F.max("_end_same_start").over(w.rowsBetween(*_BEFORE)).alias("_reach_before"),
            F.lead(start).over(w).alias("_next_start"),
        )
    )


def overlap_reasons(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    within_label: str = "SUB_PERIOD",
    overlap_label: str = "OVERLAP",
    out: str = "reason",
) -> DataFrame:
    """Flag rows that lie within, or overlap, another row of the same key.

    Rows must be distinct on ``(key, start, end)``, have a non-null key and
    ``start <= end``.  A row within another (its start >= the other's and its
    end <= the other's) gets ``within_label``; otherwise a row overlapping any
    other, including one it contains, gets ``overlap_label``; else null.

    Equivalent to the pairwise rule:

    * within: a row with the same start and a greater end, or an earlier start
      whose end reaches this row's end;
    * overlap: another row with the same start, an earlier start reaching this
      start, or the next greater start falling on or before this end.
    """
    prof = start_profile(df, key, start, end)
    joined = df.join(prof, [key, start])
    reason = F.when(within_other(start, end), F.lit(within_label)).when(overlaps_other(start, end), F.lit(overlap_label))
    return joined.select(*df.columns, reason.alias(out))


def within_other(start: str, end: str) -> Column:
    """Over a row joined to its ``start_profile``: it lies within another row of its key."""
    return (F.col("_end_same_start") > F.col(end)) | F.coalesce(F.col("_reach_before") >= F.col(end), F.lit(False))


def overlaps_other(start: str, end: str) -> Column:
    """Over a row joined to its ``start_profile``: it overlaps a different row of its key; copies of a row don't count."""
    return (
        within_other(start, end)
        | (F.col("_first_end_same_start") < F.col("_end_same_start"))
        | F.coalesce(F.col("_reach_before") >= F.col(start), F.lit(False))
        | F.coalesce(F.col("_next_start") <= F.col(end), F.lit(False))
    )


def overlap_spans(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Chain overlapping periods of a key into spans (connected components).

    Adds ``span_start``, ``span_end`` and ``span_size`` (rows in the span) to
    every row.  Periods that only touch (one ends the day before the next
    starts) stay in different spans.  Rows need a non-null key and
    ``start <= end``; repeated rows count in ``span_size`` as often as they
    occur.

    Sweep over distinct starts: a new span begins where the start lies after
    the greatest end of all earlier starts.
    """
    prof = start_profile(df, key, start, end)
    w = Window.partitionBy(key).orderBy(start)
    new_span = F.when(F.col("_reach_before").isNull() | (F.col(start) > F.col("_reach_before")), 1).otherwise(0)
    islands = prof.withColumn("_span", F.sum(new_span).over(w.rowsBetween(*_UPTO)))
    span = Window.partitionBy(key, "_span")
    islands = islands.select(
        key,
        start,
        F.min(start).over(span).alias("span_start"),
        F.max("_end_same_start").over(span).alias("span_end"),
        F.sum("_n_same_start").over(span).alias("span_size"),
    )
    return df.join(islands, [key, start]).select(*df.columns, "span_start", "span_end", F.col("span_size").cast("long"))


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _at_least_counts(values: DataFrame, queries: DataFrame, key: str | list[str]) -> DataFrame:
    """For each ``(key, q)`` of ``queries``, the number of ``values`` rows with ``v >= q``.

    ``values`` has columns ``key, v``; ``queries`` has ``key, q``.  One window
    partition per key holds the distinct values and distinct queries of that
    key only.
    """
    keys = _keys(key)
    hist = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_w"))
    qs = queries.select(*keys, F.col("q").alias("v")).distinct().withColumn("_w", F.lit(0).cast("long"))
    both = hist.withColumn("_is_q", F.lit(0)).unionByName(qs.withColumn("_is_q", F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(F.col("v").desc(), F.col("_is_q").asc())
    return (
        both.withColumn("_n", F.sum("_w").over(w.rowsBetween(*_UPTO)))
        .where(F.col("_is_q") == 1)
        .select(*keys, F.col("v").alias("q"), F.col("_n").alias("n"))
    )


def _bit_length(c: Column) -> Column:
    """Number of binary digits of a positive int column (0 for 0)."""
    return F.when(c <= 0, F.lit(0)).otherwise(F.floor(F.log2(c)).cast("int") + 1)


def dominance_counts(df: DataFrame, key: str | list[str], x: str, y: str, out: str) -> DataFrame:
    """Count, for every distinct ``(key, x, y)``, the rows of its key with ``x' <= x`` and ``y' >= y``.

    The row itself is included.  ``x`` and ``y`` are integer columns.  Returns
    ``key, x, y, out``.  This is offline two-dimensional dominance counting done
    without pairing rows: the distinct ``x`` values of a key are ranked and cut
    into Fenwick (binary indexed) blocks; a prefix of ranks is the union of at
    most one block per bit, so every count is a sum over ``O(log n)`` blocks
    of "how many ``y`` in this block are at least ``y``".  Rows are aggregated
    per (block, ``y``) before the per-block window, so each window partition
    holds at most the distinct ``y`` values of one block, never the raw rows
    of a busy key.
    """
    keys = _keys(key)
    wk = Window.partitionBy(*keys)
    pts = df.groupBy(*keys, x, y).agg(F.count(F.lit(1)).alias("_w"))
    ranks = (
        pts.select(*keys, x)
        .distinct()
        .select(*keys, x, (F.dense_rank().over(wk.orderBy(x)) - 1).alias("_i"))
        .withColumn("_levels", _bit_length(F.max("_i").over(wk) + 1))
    )
    pts = pts.join(ranks, [*keys, x])

    # Every point joins the block containing its rank on every level.  Prefix
    # queries only ever read even-numbered blocks, so odd ones are skipped.
    lvl = F.explode(F.sequence(F.lit(0), F.col("_levels") - 1))
    data = (
        pts.select(*keys, y, "_w", "_i", lvl.alias("_lvl"))
        .where(F.expr("shiftright(_i, _lvl) & 1") == 0)
        .groupBy(*keys, "_lvl", F.expr("shiftright(_i, _lvl)").alias("_node"), y)
        .agg(F.sum("_w").alias("_w"))
    )
    # A prefix [0, i] is covered by the blocks ((i + 1) >> l) - 1 of the levels l
    # whose bit is set in i + 1.
    qexp = (
        pts.select(*keys, x, y, "_i", lvl.alias("_lvl"))
        .where(F.expr("shiftright(_i + 1, _lvl) & 1") == 1)
        .withColumn("_node", F.expr("shiftright(_i + 1, _lvl) - 1"))
    )
    queries = qexp.select(*keys, "_lvl", "_node", y).distinct()
    both = data.withColumn("_is_q", F.lit(0)).unionByName(
        queries.withColumn("_w", F.lit(0).cast("long")).withColumn("_is_q", F.lit(1))
    )
    w = Window.partitionBy(*keys, "_lvl", "_node").orderBy(F.col(y).desc(), F.col("_is_q").asc())
    block_counts = (
        both.withColumn("_n", F.sum("_w").over(w.rowsBetween(*_UPTO)))
        .where(F.col("_is_q") == 1)
        .select(*keys, "_lvl", "_node", y, "_n")
    )
    return qexp.join(block_counts, [*keys, "_lvl", "_node", y]).groupBy(*keys, x, y).agg(F.sum("_n").alias(out))


def overlap_counts(df: DataFrame, key: str, start: str, end: str, few: int = 256) -> DataFrame:
    """For every row, count the other rows of its key it overlaps, lies within and contains.

    Adds ``n_overlapping``, ``n_within`` (rows it lies within) and
    ``n_containing`` (rows lying within it).  Rows must be distinct on
    ``(key, start, end)`` with ``start <= end`` and a non-null key.

    Keys with at most ``few`` rows, nearly all as a rule, are gathered and compared in place, which
    moves each row once.  The busy rest, at most one key in ``few`` rows, is counted without pairing rows.
    """
    busy = F.broadcast(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > few).select(key))
    small = _compared_counts(df.join(busy, key, "left_anti"), key, start, end)
    return small.unionByName(_ranked_counts(df.join(busy, key, "left_semi"), key, start, end))


def _compared_counts(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``overlap_counts`` for keys with few rows: each row is compared with all others of its key."""
    periods = df.groupBy(key).agg(F.collect_list(F.struct(F.col(start).alias("s"), F.col(end).alias("e"))).alias("_all"))

    def others(meets: Callable[[Column], Column]) -> Column:
        return (F.size(F.filter("_all", meets)) - 1).cast("long")

    counted = F.transform(
        "_all",
        lambda p: F.struct(
            p["s"].alias(start),
            p["e"].alias(end),
            others(lambda o: overlapping(p["s"], p["e"], o["s"], o["e"])).alias("n_overlapping"),
            others(lambda o: covers(o["s"], o["e"], p["s"], p["e"])).alias("n_within"),
            others(lambda o: covers(p["s"], p["e"], o["s"], o["e"])).alias("n_containing"),
        ),
    )
    return periods.select(key, F.inline(counted))


def _ranked_counts(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``overlap_counts`` for keys with any number of rows.

    ``n_overlapping`` = #(other end >= this start) - #(other start > this end),
    two one-dimensional counts; the other two are dominance counts (the
    second one on negated days).  Both directions of each kind run stacked in
    one pass, keyed by (key, direction), and all four counts come back to the
    rows through a single join.
    """
    days = df.select(key, start, end, F.unix_date(start).alias("_s"), F.unix_date(end).alias("_e"))
    d = F.col("_dir")

    # 1-D: direction 0 counts ends >= start; direction 1 counts starts >= end + 1.
    values = days.select(key, F.lit(0).alias("_dir"), F.col("_e").alias("v")).unionByName(
        days.select(key, F.lit(1).alias("_dir"), F.col("_s").alias("v"))
    )
    queries = days.select(key, F.lit(0).alias("_dir"), F.col("_s").alias("q")).unionByName(
        days.select(key, F.lit(1).alias("_dir"), (F.col("_e") + 1).alias("q"))
    )
    one_d = _at_least_counts(values, queries, [key, "_dir"]).select(
        key, d, F.col("q").alias("_a"), F.lit(0).alias("_b"), "n"
    )

    # 2-D: direction 2 counts rows containing this one, direction 3 (negated
    # days) rows lying within it.
    points = days.select(key, F.lit(2).alias("_dir"), F.col("_s").alias("_a"), F.col("_e").alias("_b")).unionByName(
        days.select(key, F.lit(3).alias("_dir"), (-F.col("_s")).alias("_a"), (-F.col("_e")).alias("_b"))
    )
    two_d = dominance_counts(points, [key, "_dir"], "_a", "_b", "n")

    lookups = one_d.unionByName(two_d.select(key, d, "_a", "_b", "n"))
    probes = days.select(
        key,
        start,
        end,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_dir"), F.col("_s").alias("_a"), F.lit(0).alias("_b")),
                F.struct(F.lit(1).alias("_dir"), (F.col("_e") + 1).alias("_a"), F.lit(0).alias("_b")),
                F.struct(F.lit(2).alias("_dir"), F.col("_s").alias("_a"), F.col("_e").alias("_b")),
                F.struct(F.lit(3).alias("_dir"), (-F.col("_s")).alias("_a"), (-F.col("_e")).alias("_b")),
            )
        ).alias("_p"),
    ).select(key, start, end, "_p.*")
    joined = probes.join(lookups, [key, "_dir", "_a", "_b"])

    def pick(direction: int) -> Column:
        return F.sum(F.when(d == direction, F.col("n")).otherwise(0))

    return joined.groupBy(key, start, end).agg(
        (pick(0) - pick(1) - 1).cast("long").alias("n_overlapping"),
        (pick(2) - 1).cast("long").alias("n_within"),
        (pick(3) - 1).cast("long").alias("n_containing"),
    )


def overlapping(
    a_start: Column, a_end: Column, b_start: Column, b_end: Column
) -> Column:
    """Closed-range overlap test: sharing one day counts."""
    return (a_start <= b_end) & (b_start <= a_end)


def covers(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """``a`` covers ``b`` when it starts no later and ends no earlier (equality included)."""
    return (a_start <= b_start) & (a_end >= b_end)


def binned_overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    start: str,
    end: str,
    bin_days: int = 32,
    max_bins: int = 256,
) -> DataFrame:
    """All (left, right) row pairs of one key whose periods overlap, without comparing all pairs.

    ``left`` and ``right`` carry ``key``, ``start``, ``end`` (dates) plus any
    payload; the result has the left columns prefixed ``l_`` and the right
    ones ``r_``.  Each period is copied into the ``bin_days``-day bins it
    touches and rows meet only inside a shared bin, so the rows compared are
    those touching the same few weeks, not every pair of a busy key.  A pair
    is kept only in the bin holding the later of the two starts (a day both
    periods contain), so it comes out once.  Periods spanning more than
    ``max_bins`` bins (garbage dates spanning centuries) are joined
    separately by key and range; they are few by nature.
    """

    def prep(df: DataFrame, p: str) -> DataFrame:
        cols = [F.col(c).alias(f"{p}{c}") for c in df.columns]
        first = F.floor(F.unix_date(start) / bin_days).cast("long")
        last = F.floor(F.unix_date(end) / bin_days).cast("long")
        return df.select(*cols, first.alias(f"{p}_b0"), last.alias(f"{p}_b1"))

    lp, rp = prep(left, "l_"), prep(right, "r_")

    def is_long(p: str) -> Column:
        return (F.col(f"{p}_b1") - F.col(f"{p}_b0")) >= max_bins

    overlap = overlapping(F.col(f"l_{start}"), F.col(f"l_{end}"), F.col(f"r_{start}"), F.col(f"r_{end}"))
    same_key = F.col(f"l_{key}") == F.col(f"r_{key}")
    out_cols = [f"l_{c}" for c in left.columns] + [f"r_{c}" for c in right.columns]

    def binned(df: DataFrame, p: str) -> DataFrame:
        return df.where(~is_long(p)).withColumn(f"{p}_bin", F.explode(F.sequence(F.col(f"{p}_b0"), F.col(f"{p}_b1"))))

    later_start_bin = F.floor(F.unix_date(F.greatest(F.col(f"l_{start}"), F.col(f"r_{start}"))) / bin_days)
    short = (
        binned(lp, "l_")
        .join(binned(rp, "r_"), same_key & (F.col("l__bin") == F.col("r__bin")))
        .where(overlap & (F.col("l__bin") == later_start_bin))
        .select(*out_cols)
    )
    long_left = lp.where(is_long("l_")).join(rp, same_key & overlap).select(*out_cols)
    long_right = lp.where(~is_long("l_")).join(rp.where(is_long("r_")), same_key & overlap).select(*out_cols)
    return short.unionByName(long_left).unionByName(long_right)
