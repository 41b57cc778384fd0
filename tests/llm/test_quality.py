"""Tests for quality metrics, quantile sketches and the thresholds derived from them."""

import numpy as np
import pytest

from aerotally.llm import quantile_sketch, queries
from aerotally.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_sql_file,
    collect_by_id,
    documents,
    random_text,
)
from tests.support import frame, rows


def test_quality_counts_match_reference_sql(spark, corpus_dir):
    quality_df = queries.document_quality(spark, corpus_dir)
    assert_matches_sql_file(quality_df, "base_quality_counts.sql", corpus_dir)
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_quality_filter_agrees_with_held_out_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    quality_df = (
        queries.document_quality(spark, sample)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


def test_quality_thresholds_are_computed_per_source(spark):
    def make_markup_text(seed):
        return random_text(seed, 100).replace(" ", " ** ", 40)

    input_rows = [(n, random_text(n, 100), "en", "news", 0) for n in range(600)]
    input_rows += [(n, make_markup_text(n), "en", "wiki", 0) for n in range(600, 700)]
    input_rows += [
        (-1, make_markup_text(1), "en", "news", 0),
        (-2, make_markup_text(2), "en", "lone source", 0),
    ]
    quality_df = evaluate_quality(frame(spark, DOCUMENTS_SCHEMA, input_rows))
    assert collect_by_id(quality_df.where("NOT kept"), "out_of_bounds") == {
        -1: ["symbols"],
        -2: ["symbols"],
    }


def test_each_signal_rejects_corresponding_low_quality_text(spark):
    words = random_text(0, 100).split()
    low_quality_texts = {
        "capitals": " ".join(words).upper(),
        "word_length": " ".join(map("".join, zip(words, words[1:], words[2:]))),
        "stutters": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\n".join(
            f"{random_text(n, 9)}\nhome\nback\nnext\ntop" for n in range(20)
        ),
    }
    quality_df = evaluate_quality(
        documents(
            spark,
            [*low_quality_texts.values(), *(random_text(n, 99) for n in range(50))],
        )
    )
    assert collect_by_id(quality_df.where("NOT kept"), "out_of_bounds") == {
        n: [signal] for n, signal in enumerate(low_quality_texts)
    }


def test_filter_preserves_columns_and_drops_only_empty_edge_case_rows(unruly):
    assert rows(filter_by_quality(unruly)) == rows(unruly.where("text <> ''"))


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    values_df = spark.range(20_000).selectExpr(
        "id % 7 AS crawl", "0 AS key", "pow(id, 3) / 1e7 AS value"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(values_df, ["key", "crawl"], "value"), ["key"]
    )
    assert rows(merged_df) == rows(
        quantile_sketch.build_sketch(values_df, ["key"], "value")
    )
    estimated = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], {"low": 0.05, "high": 0.99}
    ).first()
    exact = np.quantile(
        np.arange(20_000) ** 3 / 1e7, [0.05, 0.99], method="inverted_cdf"
    )
    assert [estimated.low, estimated.high] == pytest.approx(exact, rel=0.01)
