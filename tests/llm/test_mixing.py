"""Tests for fitting sampling rates by raking (iterative proportional fitting) and sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally.llm import queries
from aerotally.llm.mixing import (
    draw_sample,
    fit_sampling_rates,
    classify_topic,
    mix_documents,
)
from aerotally.llm.tables import read_documents
from tests.llm.corpus import collect_by_id, tokenize
from tests.support import frame, get_physical_plan, rows

CELLS_SCHEMA = "source string, lang string, topic string, tokens long"


def test_sampling_rates_match_reference_raking(spark):
    token_counts = np.random.default_rng(0).integers(200, 1000, (3, 2, 2))
    token_counts[0, 0] *= 20
    target_shares = [
        np.array([0.2, 0.3, 0.5]),
        np.array([0.5, 0.5]),
        np.array([0.7, 0.3]),
    ]
    raked = token_counts.astype(float)
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        raked *= np.expand_dims(
            target_shares[axis] * 0.02 * token_counts.sum() / raked.sum(other_axes),
            other_axes,
        )

    docs_df = frame(
        spark,
        CELLS_SCHEMA,
        [(*map(str, index), int(n)) for index, n in np.ndenumerate(token_counts)],
    )
    weights = [
        {str(value): 10 * share for value, share in enumerate(shares)}
        for shares in target_shares
    ]
    targets = dict(zip(("source", "lang", "topic"), weights))
    for cell, _, rate in fit_sampling_rates(
        docs_df, targets, F.col("tokens"), 0.02, tolerance=1e-4
    ).collect():
        assert rate == pytest.approx(
            (raked / token_counts)[tuple(map(int, cell))], abs=5e-4
        )


def test_rare_value_is_fully_sampled_and_unlisted_value_is_excluded(spark):
    tokens_by_source = {
        "big": 1000,
        "scarce": 10,
        None: 490,
        "unlisted": 500,
        "wordless": 0,
    }
    docs_df = frame(spark, "source string, tokens long", tokens_by_source.items())
    targets = {"source": {"big": 2, "scarce": 1, None: 1, "absent": 9, "wordless": 9}}
    rates = {
        row.cell[0]: row.rate
        for row in fit_sampling_rates(docs_df, targets, F.col("tokens")).collect()
    }
    expected = {"big": 0.5, "scarce": 1, None: 250 / 490, "unlisted": 0, "wordless": 0}
    assert rates == pytest.approx(expected)


def test_sample_meets_targets_and_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "10 + id % 7 AS tokens",
    )
    rates_df = fit_sampling_rates(docs_df, {"source": 0.0}, F.col("tokens"))
    sample_df = draw_sample(docs_df, rates_df, ["source"]).where("sampled")
    expected_tokens = pytest.approx(60_000 * 13 * 0.5 / 5, rel=0.04)
    assert [row[1] for row in sample_df.groupBy("source").sum("tokens").collect()] == [
        expected_tokens
    ] * 5
    assert rows(
        draw_sample(docs_df.repartition(3), rates_df, ["source"]).where("sampled")
    ) == rows(sample_df)
    assert rows(
        draw_sample(docs_df, rates_df, ["source"], seed=1).where("sampled")
    ) != rows(sample_df)


def test_source_mixture_meets_all_targets_without_python_udf(spark, corpus_dir):
    mixture_df = queries.source_mixture(spark, corpus_dir)
    texts = collect_by_id(read_documents(spark, corpus_dir), "text")
    assert collect_by_id(mixture_df, "n_tokens") == {
        doc_id: len(tokenize(t)) for doc_id, t in texts.items()
    }
    assert "Python" not in get_physical_plan(mixture_df)
    mixture_rows = mixture_df.collect()
    for column, exponent in queries.MIXTURE_TARGETS.items() if len(texts) > 100 else ():
        available, expected = Counter(), Counter()
        for row in mixture_rows:
            available[row[column]] += row.n_tokens
            expected[row[column]] += row.n_tokens * row.probability
        scale = (
            available.total()
            / 2
            / sum(tokens**exponent for tokens in available.values())
        )
        targets = {
            value: scale * tokens**exponent for value, tokens in available.items()
        }
        assert dict(expected) == pytest.approx(targets, rel=0.01)


def test_edge_case_rows_pass_through_unchanged(unruly):
    targets = {"source": 1.0, "lang": 1.0, "cell": 1.0}
    mixed_df = mix_documents(
        unruly, targets, derived={"cell": classify_topic()}, token_share=1.0
    )
    assert rows(mixed_df) == rows(unruly)
