"""Document quality filtering with adaptive thresholds per language and source.

A document fails the base rules if it is very short or highly repetitive. Otherwise it is kept
unless one of its signals is an outlier for its language and source. Thresholds are based on the
interquartile range (IQR) rather than percentile cutoffs, so a group without outliers loses no rows.

A null text is treated as empty and fails. A null language or source forms its own group. Ids are
ignored: every row is evaluated, and duplicate rows get the same result. Bounds are inclusive.
"""

import string
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm import quantile_sketch
from aerotally.llm.arrays import Lists, is_duplicated, hash_with_salt
from aerotally.llm.frames import utf8_bytes
from aerotally.llm.words import (
    PRESERVE_CASE_TABLE,
    iter_chunk_slices,
    hash_spans,
    tokenize_words,
    window_starts,
)
from aerotally.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)


class Signal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a floor on the IQR, in case it is near zero."""

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.125),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.07),
    "stutters": Signal("n_stutters", "n_words", 0.05),
}
SKETCH_KEYS = ("lang", "source", "signal")
# A power of two, so floating-point weights sum exactly in any order.
PRIOR_POINTS = 8


def evaluate_quality(
    docs: DataFrame, iqr_factor: float = 4.0, prior_docs: int = 30
) -> DataFrame:
    """Return doc_id, ``COUNT_FIELDS``, base_failed, kept and out_of_bounds for each row.

    Texts are scanned once. See :func:`fit_thresholds` for the parameters.
    """
    counts_df = materialize(docs.select("doc_id", "lang", "source", text_counts()))
    thresholds = fit_thresholds(
        build_signal_sketches(counts_df), iqr_factor, prior_docs
    )
    evaluated = apply_thresholds(counts_df, thresholds)
    return evaluated.select(
        "doc_id", "counts.*", "base_failed", "kept", "out_of_bounds"
    )


def filter_by_quality(
    docs: DataFrame, iqr_factor: float = 4.0, prior_docs: int = 30
) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`. Texts are scanned twice, not materialized."""
    counts_df = docs.select(
        F.struct("*").alias("document"), "lang", "source", text_counts()
    )
    thresholds = fit_thresholds(
        build_signal_sketches(counts_df), iqr_factor, prior_docs
    )
    evaluated = apply_thresholds(counts_df, thresholds)
    return evaluated.where("kept").select("document.*")


def text_counts() -> Column:
    """Return a ``counts`` struct column with the ``COUNT_FIELDS`` computed over the whole text.

    Blank lines are ignored. ``n_repeat_words`` counts words covered by an 8-gram that occurs more
    than once in the text, and ``n_stutters`` counts words equal to the preceding word.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in each filter.
    return (
        F.arrow_udf(_count_batch, schema)
        .asNondeterministic()(utf8_bytes())
        .alias("counts")
    )


def build_signal_sketches(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per lang, source and signal from rows that pass the base rules."""
    values = counts_df.where(~_fails_base_rules()).select(
        "lang",
        "source",
        F.explode(_build_signal_map(_signal_value)).alias("signal", "value"),
    )
    return materialize(quantile_sketch.build_sketch(values, SKETCH_KEYS, "value"))


def fit_thresholds(
    sketches: DataFrame, iqr_factor: float = 4.0, prior_docs: int = 30
) -> DataFrame:
    """Fit a ``limits`` map of each signal's ``low`` and ``high`` bounds per lang and source.

    The bounds lie ``iqr_factor`` interquartile ranges beyond the quartiles. Each group's sketch is
    first smoothed with a language-wide prior weighted as ``prior_docs`` documents, so a source with
    only a few documents does not determine its own thresholds.
    """
    quantiles = {f"point_{n}": (n + 0.5) / PRIOR_POINTS for n in range(PRIOR_POINTS)}
    lang_sketches = quantile_sketch.merge(sketches, ["lang", "signal"])
    lang_quantiles = quantile_sketch.estimate_quantiles(
        lang_sketches, ["lang", "signal"], quantiles
    ).alias("wide")
    prior_points = (
        sketches.select(*SKETCH_KEYS)
        .distinct()
        .alias("own")
        .join(
            lang_quantiles,
            F.expr("own.lang <=> wide.lang AND own.signal = wide.signal"),
        )
        .select("own.*", F.explode(F.array(*quantiles)).alias("value"))
    )
    priors = quantile_sketch.build_sketch(
        prior_points, SKETCH_KEYS, "value", prior_docs / PRIOR_POINTS
    )
    merged = quantile_sketch.merge(sketches.unionByName(priors), SKETCH_KEYS)
    quartiles = quantile_sketch.estimate_quantiles(
        merged, SKETCH_KEYS, {"q1": 0.25, "q3": 0.75}
    )

    q1, q3 = F.col("q1"), F.col("q3")
    min_iqr = _build_signal_map(lambda signal: F.lit(signal.least_spread))[
        F.col("signal")
    ]
    margin = iqr_factor * F.greatest(q3 - q1, min_iqr)
    limit = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    limits = F.map_from_entries(F.collect_list(F.struct("signal", limit)))
    return materialize(quartiles.groupBy("lang", "source").agg(limits.alias("limits")))


def apply_thresholds(counts_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add base_failed, out_of_bounds and kept. Groups without thresholds use only base rules."""

    def check_bounds(name: str, signal: Signal) -> Column:
        value = _signal_value(signal)
        limit = F.try_element_at("limits", F.lit(name))
        too_low = F.lit(signal.two_sided) & (value < limit["low"])
        return F.when((value > limit["high"]) | too_low, name)

    join_conditions = [
        counts_df[key].eqNullSafe(thresholds[key]) for key in ("lang", "source")
    ]
    violations = F.array_compact(
        F.array(*(check_bounds(*entry) for entry in SIGNALS.items()))
    )
    return counts_df.join(thresholds, reduce(and_, join_conditions), "left").select(
        counts_df["*"],
        _fails_base_rules().alias("base_failed"),
        violations.alias("out_of_bounds"),
        (~_fails_base_rules() & (F.size(violations) == 0)).alias("kept"),
    )


def _fails_base_rules() -> Column:
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _signal_value(signal: Signal) -> Column:
    return F.try_divide(f"counts.{signal.part}", f"counts.{signal.whole}")


def _build_signal_map(column_fn) -> Column:
    return F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*map(column_fn, SIGNALS.values()))
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    chunk_counts = [
        _count_chunk(texts[rows].to_pylist()) for rows in iter_chunk_slices(texts)
    ]
    columns = [
        np.concatenate([counts[name] for counts in chunk_counts])
        for name in COUNT_FIELDS
    ]
    return pa.StructArray.from_arrays(columns, COUNT_FIELDS)


def _count_chunk(texts: list[bytes]) -> dict[str, np.ndarray]:
    def count_occurrences(characters: bytes) -> np.ndarray:
        other_bytes = bytes(range(256)).translate(None, characters)
        return np.array([len(text.translate(None, other_bytes)) for text in texts])

    tokens = tokenize_words(texts, PRESERVE_CASE_TABLE)
    words = tokens.hashes
    word_bytes = np.diff(
        np.concatenate(([0], np.cumsum(tokens.ends - tokens.starts)))[words.bounds]
    )
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    pairs = window_starts(words, 2)
    adjacent_repeats = pairs.where(
        words.values[pairs.values] == words.values[pairs.values + 1]
    )
    return {
        "n_words": words.sizes,
        "word_chars": word_bytes - count_occurrences(UTF8_CONTINUATIONS),
        "n_symbols": count_occurrences(SYMBOLS),
        "n_dup_lines": np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines]
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.array([len(doc_lines) for doc_lines in lines]),
        "n_capitals": count_occurrences(CAPITALS),
        "n_stutters": adjacent_repeats.sizes,
    }


def _count_repeated_words(words: Lists) -> np.ndarray:
    starts = window_starts(words, REPEAT_WINDOW)
    window_hashes = hash_with_salt(
        hash_spans(words.values, starts.values, REPEAT_WINDOW), starts.owners
    )
    repeated_starts = starts.values[is_duplicated(window_hashes)]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return words.where(covered).sizes
