"""Passage-level deduplication: remove long passages that appear in an earlier document.

Candidate paragraphs (lines) are found by MinHash LSH on their word n-grams, verified by exact
Jaccard similarity and clustered by connected components. Within each cluster, only the document
with the lowest id keeps its paragraphs.

Paragraph matching misses passages embedded in a longer paragraph or spread over short lines, so
content-defined word windows are deduplicated as well. Windows are selected by winnowing (Schleimer,
Wilkerson and Aiken, 2003), which guarantees that two copies of a passage share at least one. Unlike
paragraphs, windows must match exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import GOLDEN_RATIO, Lists, decode_hash_lists, expand_ranges
from aerotally.llm.bloom import bloom_left_join
from aerotally.llm.clustering import fingerprint, find_cluster_representatives
from aerotally.llm.collisions import find_colliding_keys
from aerotally.llm.frames import (
    estimate_word_count,
    select_ids_and_bytes,
    join_group_aggregates,
    prompt_shuffle_cleanup,
    unique_column_name,
    utf8_bytes,
)
from aerotally.llm.minhash import Banding, tune_banding
from aerotally.llm.packing import Arrays
from aerotally.llm.words import (
    TokenizedTexts,
    chunk_batches,
    hash_spans,
    tokenize_words,
    text_shingles,
    window_starts,
)
from aerotally.workspace import materialize, materialize_with_count, release

# A byte span within a document. ``version`` distinguishes different texts with the same id.
# ``check`` is 0 for a paragraph and a secondary hash for a winnowed window.
SPAN_FIELDS = {"doc_id": np.int64} | dict.fromkeys(
    ("version", "start", "stop", "check"), np.int32
)
CUT_RESULT_SCHEMA = (
    "text binary, n_removed_words long, removed array<struct<start int, stop int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Remove duplicate passages from ``text``; add ``n_removed_words`` and the ``removed`` spans.

    Near-duplicate paragraphs of at least ``min_words`` words are removed in full. A pair whose
    similarity equals ``threshold`` is detected with probability ``recall``. Exact duplicate
    passages of that length are always detected and removed, leaving at most ``min_words / 5`` words
    at either end. Passages as short as 80% of ``min_words`` may also be detected. Matching is
    case-insensitive for A-Z. Spans are zero-based code point offsets into the original text.

    Duplicates within a document are kept. Null or empty texts and rows with a null id are left
    unchanged. Rows that share an id are treated as versions of one document: they are not
    deduplicated against each other, and spans are computed separately for each text.
    """
    if not 0 < threshold <= 1 or min_words < width:
        raise ValueError(
            "The threshold must be in (0, 1], and a passage at least one n-gram long"
        )
    banding = tune_banding(threshold, recall)
    texts = select_ids_and_bytes(docs).dropna().select("*", _text_version_hash())
    keys_per_word = banding.bands / min_words + 2 / (min_words // 5 + 2)

    with prompt_shuffle_cleanup(docs.sparkSession):
        key_fn = partial(_compute_span_keys, banding, min_words, width)
        expected_keys = estimate_word_count(texts) * keys_per_word
        collisions = materialize(
            find_colliding_keys(texts, key_fn, SPAN_FIELDS, expected_keys)
        )
        paragraphs = materialize(
            _with_shingles(collisions.where("check = 0"), texts, width)
        )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        representatives = find_cluster_representatives(
            paragraphs, partial(_build_lsh_buckets, banding), exact_threshold
        )

        windows = collisions.where("check <> 0")
        first_docs = windows.groupBy("key", "check").agg(
            F.min("doc_id").alias("first_doc")
        )
        clustered = (
            paragraphs.select("*", fingerprint())
            .join(representatives, "fingerprint")
            .unionByName(
                join_group_aggregates(windows, first_docs, "key", "check"),
                allowMissingColumns=True,
            )
        )
        removal_col = unique_column_name(docs, "removal")
        docs_with_spans = _with_spans(
            docs, clustered.where("doc_id > first_doc"), removal_col
        )
        release(collisions, paragraphs, representatives)
    return _remove_spans(docs_with_spans, F.col(removal_col)["spans"]).drop(removal_col)


def _text_version_hash() -> Column:
    return F.hash(utf8_bytes()).alias("version")


def _compute_span_keys(
    banding: Banding, min_words: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    """Yield LSH band keys for long paragraphs and hashes for winnowed windows, with their spans."""
    margin = min_words // 5
    for chunk in chunk_batches(batches):
        words = tokenize_words(chunk["text"].to_pylist())
        hashes = words.hashes.values

        line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        lines = Lists(hashes, np.searchsorted(words.starts, line_feeds))
        long_lines = np.flatnonzero(lines.sizes >= min_words)
        starts = lines.bounds[long_lines]
        lengths = lines.sizes[long_lines]
        ngrams = expand_ranges(starts, lengths - width + 1)
        keys = banding.keys(
            Lists(hash_spans(hashes, ngrams.values, width), ngrams.bounds)
        ).ravel()
        spans = _build_spans(words, chunk, starts, lengths)
        spans = {name: values.repeat(banding.bands) for name, values in spans.items()}
        yield {"key": keys, **spans, "check": np.zeros(len(keys), np.int32)}

        length = min_words - margin
        starts = window_starts(words.hashes, length).values
        keys = hash_spans(hashes, starts, length)
        selected = _winnow(keys, margin + 1)
        check_hashes = (
            hash_spans(hashes, starts[selected], length, GOLDEN_RATIO).astype(np.int32)
            | 1
        )
        yield {
            "key": keys[selected],
            **_build_spans(words, chunk, starts[selected], length),
            "check": check_hashes,
        }


def _build_spans(
    words: TokenizedTexts,
    chunk: pa.RecordBatch,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> Arrays:
    rows = np.searchsorted(words.hashes.bounds, starts, side="right") - 1
    return {
        "doc_id": chunk["doc_id"].to_numpy()[rows],
        "version": chunk["version"].to_numpy()[rows],
        "start": (words.starts[starts] - words.text_starts[rows]).astype(np.int32),
        "stop": (words.ends[starts + lengths - 1] - words.text_starts[rows]).astype(
            np.int32
        ),
    }


def _winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of at least one sliding window."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    minima = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        np.minimum(minima, hashes[offset : offset + num_windows], out=minima)
    selected = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        selected[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == minima
        )
    return np.flatnonzero(selected)


def _with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add a struct column with each document's sorted, distinct spans, or null if it has none."""
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "stop"))).alias("spans")
    keyed_spans = spans.select(
        F.xxhash64("doc_id", "version").alias("owner"), "start", "stop"
    )
    spans_by_doc = materialize_with_count(
        keyed_spans.distinct().groupBy("owner").agg(sorted_spans)
    )
    join_key = F.xxhash64(F.col("doc_id").cast("long"), _text_version_hash())
    return bloom_left_join(
        docs, *spans_by_doc, output_col, on=(join_key, F.col("owner"))
    )


def _with_shingles(spans: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = text_shingles(chunk["text"].to_pylist(), width)
            shingles = [sets.at(row).tobytes() for row in range(len(chunk))]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(shingles)
            )

    return (
        _with_spans(texts, spans, "found")
        .where("found IS NOT NULL")
        .selectExpr(
            "doc_id",
            "version",
            """inline(transform(found.spans, at -> struct(
                at[0] AS start, at[1] AS stop, substring(text, at[0] + 1, at[1] - at[0]) AS text
            )))""",
        )
        .mapInArrow(
            compute_shingles,
            "doc_id long, version int, start int, stop int, shingles binary",
        )
        .where("length(shingles) > 0")
    )


def _build_lsh_buckets(banding: Banding, sets: DataFrame, _elements: int) -> DataFrame:
    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "shingles"):
            keys = banding.keys(decode_hash_lists(chunk["shingles"].to_pylist()))
            nodes = chunk["node"].to_numpy().repeat(banding.bands)
            yield pa.record_batch([keys.ravel().view(np.int64), nodes], ["key", "node"])

    return materialize(
        sets.select("node", "shingles").mapInArrow(
            compute_band_keys, "key long, node long"
        )
    )


def _remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    @F.arrow_udf(CUT_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            _remove_byte_spans(text.as_py() or b"", doc_spans.as_py() or [])
            for text, doc_spans in zip(texts, spans)
        ]
        span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
        fields = {
            "text": pa.binary(),
            "n_removed_words": pa.int64(),
            "removed": pa.list_(span_type),
        }
        return pa.array(rows, pa.struct(fields))

    # Pass null for texts with nothing to remove, to avoid serializing them to Python.
    result = remove_spans_udf(
        F.when(spans.isNotNull(), F.col("text").cast("binary")), spans
    )
    output_cols = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(
            result["text"].cast("string")
        ),
        "n_removed_words": result["n_removed_words"],
        "removed": result["removed"],
    }
    return docs.withColumns(output_cols)


def _remove_byte_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove sorted byte spans without leaving empty lines or double spaces in their place."""
    merged: list[list[int]] = []
    for start, stop in spans:
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])

    output = bytearray()
    removed = []
    n_removed_words = 0
    cursor = code_points = 0
    at_line_start = False
    for start, stop in [*merged, (len(text), len(text))]:
        before = text[cursor:start]
        passage = text[start:stop]
        output += before.lstrip() if at_line_start else before
        if passage:
            while output.endswith((b" ", b"\t")):
                output.pop()
            char_start = code_points + len(before.decode(errors="replace"))
            code_points = char_start + len(passage.decode(errors="replace"))
            removed.append((char_start, code_points))
            n_removed_words += len(passage.split())
        cursor = stop
        at_line_start = output[-1:] in (b"", b"\n")
    suffix_removed = merged and merged[-1][1] == len(text)
    return (
        bytes(output.rstrip() if suffix_removed else output),
        n_removed_words,
        removed,
    )
