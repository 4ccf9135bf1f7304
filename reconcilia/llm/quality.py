"""Quality rules for documents: one table of thresholds, compiled into one projection.

Every measure is a built-in column expression over the whole text, so the rules
run inside a single scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcilia.llm.common import WHITE, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is it that for on was be with as are by this from at or an "
    "de la le les et un une en que qui des du au dans pour par est "
    "der die das und den dem von zu ist ein eine mit im für auf nicht "
    "el los las es con por del y una para se no lo"
).split()

#: Measure, smallest and largest accepted value (None: no bound). A document is kept
#: when every measure lies within its bounds.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 50, None),
    ("mean_word_length", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
    ("repeated_word_share", None, 0.5),
)


def _with_counts(docs: DataFrame, text: str) -> DataFrame:
    """Add the counts behind the measures as columns starting with ``q_``."""
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("q_words", words_of(F.col(text)))
    # Three-word windows as 64-bit hashes: equal windows have equal hashes.
    windows = F.transform(
        F.slice("q_words", F.lit(1), F.greatest(F.size("q_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("q_words", i + 1), F.get("q_words", i + 2)),
    )
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    df = df.select("*", windows.alias("q_windows"), lines.alias("q_lines"))
    # Only texts with a repeated window pay for sorting the windows.
    order = F.when(
        F.size(F.array_distinct("q_windows")) < F.size("q_windows"),
        F.sort_array(F.transform("q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    df = df.withColumn("q_order", order)
    again = F.filter(
        "q_order",
        lambda x, j: F.coalesce(x["h"] == F.get("q_order", j - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("q_order", j + 1)["h"], F.lit(False)),
    )
    # Words covered by the repeated windows: each window adds the words past the previous one.
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    stops = F.size(F.filter("q_words", lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(STOP_WORDS)))
    return df.select(
        "*",
        F.size("q_words").cast("long").alias("q_n_words"),
        F.length(F.translate(body, WHITE, "")).cast("long").alias("q_word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("q_n_symbols"),
        (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long").alias("q_n_dup_lines"),
        F.size("q_lines").alias("q_n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("q_n_repeat_words"),
        stops.alias("q_n_stops"),
    ).drop("q_words", "q_windows", "q_lines", "q_order")


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("q_n_words"), F.lit(1))
    return {
        "n_words": F.col("q_n_words"),
        "mean_word_length": F.col("q_word_chars") / words,
        "symbols_per_word": F.col("q_n_symbols") / words,
        "stop_word_share": F.col("q_n_stops") / words,
        "duplicate_line_share": F.col("q_n_dup_lines") / F.greatest(F.col("q_n_lines"), F.lit(1)),
        "repeated_word_share": F.col("q_n_repeat_words") / words,
    }


def compile_rules(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one boolean expression over the counts."""
    measures, verdict = _measures(), F.lit(True)
    for name, low, high in thresholds:
        if low is not None:
            verdict = verdict & (measures[name] >= F.lit(low))
        if high is not None:
            verdict = verdict & (measures[name] <= F.lit(high))
    return verdict


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """One row per document: its key, the counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words, fail the base rule and are not kept.
    Repeated rows are judged one by one; other columns are ignored.
    """
    slim = docs.select(F.col(key).alias(key), F.col(text).alias("q_text"))
    counted = _with_counts(slim, "q_text")
    failed = (F.col("q_n_words") < 50) | (100 * F.col("q_n_repeat_words") > 50 * F.col("q_n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select(
        key,
        *[F.col(f"q_{n}").alias(n) for n in names],
        failed.alias("base_failed"),
        (~failed & compile_rules(thresholds)).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    own = [F.col(f"q_row.{c}").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("q_row"), F.col(text).alias("q_text"))
    failed = (F.col("q_n_words") < 50) | (100 * F.col("q_n_repeat_words") > 50 * F.col("q_n_words"))
    # A filter must not be pushed below the counts: it would split the text again for every word.
    # It stays above a column that is not deterministic, as long as it reads that column.
    judged = _with_counts(packed, "q_text").withColumn("q_row_id", F.monotonically_increasing_id())
    return judged.where((F.col("q_row_id") >= 0) & ~failed & compile_rules(thresholds)).select(*own)
