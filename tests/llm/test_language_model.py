"""Tests for the Gibbs sampler against exact distributions and for scoring against a reference."""

import math
import random
import subprocess
import sys
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark import cloudpickle

from aerotally.llm import bigrams, language_model, queries
from aerotally.llm.compact import CompactLayout, ByteEncodedCounts, RunLengthEncoded
from aerotally.llm.language_model import _GibbsSweep, fit_language_model
from aerotally.llm.perplexity import score_documents
from aerotally.llm.seating import PitmanYorParams
from aerotally.llm.words import tokenize_words
from tests.llm.corpus import (
    assert_matches_sql_file,
    collect_by_id,
    documents,
    random_text,
)
from tests.support import multiset, rows

RESTAURANT = PitmanYorParams(discount=0.75, strength=2.0)


def enumerate_seatings(num_customers: int) -> list[list[int]]:
    """Return the table sizes of every seating arrangement in a Chinese restaurant process."""
    if not num_customers:
        return [[]]
    return [
        [size + (table == chosen_table) for table, size in enumerate(sizes)]
        + [1] * (chosen_table == len(sizes))
        for sizes in enumerate_seatings(num_customers - 1)
        for chosen_table in range(len(sizes) + 1)
    ]


def table_weights(sizes: list[int]) -> float:
    return math.prod(n - RESTAURANT.discount for size in sizes for n in range(1, size))


def test_stirling_numbers_match_sum_over_all_seatings():
    expected = [
        sum(table_weights(s) for s in enumerate_seatings(6) if len(s) == num_tables)
        for num_tables in range(7)
    ]
    assert np.exp(RESTAURANT.log_stirling(6)[6]) == pytest.approx(expected)


def test_gibbs_sampler_converges_to_exact_posterior():
    customer_counts = np.array([4, 3])
    parent_probs = np.array([0.6, 0.1])
    expected = np.zeros((5, 4))
    observed = np.zeros((5, 4))
    for seating_a, seating_b in product(enumerate_seatings(4), enumerate_seatings(3)):
        new_tables_weight = math.prod(
            map(RESTAURANT.new_table_weight, range(len(seating_a + seating_b)))
        )
        parent_likelihood = parent_probs[0] ** len(seating_a) * parent_probs[1] ** len(
            seating_b
        )
        expected[len(seating_a), len(seating_b)] += (
            new_tables_weight * table_weights(seating_a + seating_b) * parent_likelihood
        )

    rng = np.random.default_rng(0)
    table_counts = customer_counts
    for _ in range(8_000):
        rates = RESTAURANT.draw_auxiliary(table_counts.sum(), rng) * parent_probs
        table_counts = RESTAURANT.draw_tables(customer_counts, rates, rng)
        observed[tuple(table_counts)] += 1
    assert observed / observed.sum() == pytest.approx(
        expected / expected.sum(), abs=0.02
    )


@pytest.mark.parametrize("rate", [0.01, 3, 100, 700, 20_000])
def test_draw_tables_matches_exact_moments_for_large_counts(rate):
    table_counts = np.arange(1, 701)
    log_weights = RESTAURANT.log_stirling(700)[700, 1:] + table_counts * np.log(
        RESTAURANT.discount * rate
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    expected_mean = probs @ table_counts
    expected_std = math.sqrt(probs @ (table_counts - expected_mean) ** 2)
    samples = RESTAURANT.draw_tables(
        np.full(5_000, 700), np.full(5_000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(expected_mean, rel=0.03)
    assert samples.std() == pytest.approx(expected_std, rel=0.15, abs=0.3)


def test_batched_draws_match_elementwise_inverse_cdf_sampling():
    customer_counts = np.arange(2, 513).repeat(3)
    rates = np.random.default_rng(0).lognormal(0, 6, len(customer_counts))
    log_stirling = RESTAURANT.log_stirling(512)
    rng = np.random.default_rng(1)
    expected = []
    for count, rate in zip(customer_counts, rates):
        log_weights = log_stirling[count, 1:] + np.arange(512) * np.log(
            RESTAURANT.discount * rate
        )
        cumulative = np.exp(log_weights - log_weights.max()).cumsum()
        expected.append(1 + np.searchsorted(cumulative, rng.random() * cumulative[-1]))
    assert (
        RESTAURANT.draw_tables(
            customer_counts, rates, np.random.default_rng(1)
        ).tolist()
        == expected
    )


def test_stirling_numbers_are_cached_across_blocks(monkeypatch):
    block = np.array([2, 500]), np.ones(2)
    first_draw = RESTAURANT.draw_tables(*block, np.random.default_rng(0))
    monkeypatch.delattr(PitmanYorParams, "log_stirling")
    assert (
        RESTAURANT.draw_tables(*block, np.random.default_rng(0)).tolist()
        == first_draw.tolist()
    )


def test_document_scores_matches_reference_sql_and_beats_unigrams_on_held_out_text(
    spark, corpus_dir
):
    scores_df = queries.document_scores(spark, corpus_dir)
    assert_matches_sql_file(scores_df, "unigram_scores.sql", corpus_dir)
    assert all(
        -math.inf < score < 0 for score in collect_by_id(scores_df, "score").values()
    )
    held_out = scores_df.where("held_out").collect()
    if len(held_out) > 100:
        assert sum(row.score for row in held_out) > sum(
            row.base_score for row in held_out
        )


def test_probabilities_sum_to_one_and_reflect_word_order(spark):
    rng = random.Random(0)
    corpus = [
        " ".join(rng.choices(["a b", "a b", "a b", "c", "b c"], k=12))
        for _ in range(80)
    ]
    model = fit_language_model(
        documents(spark, corpus), burn_in=1, samples=2, tokens_per_block=150
    )
    words = ["a", "b", "c", "unknown"]
    texts = ["", *words, *map(" ".join, product(words, words)), "a b " * 2_000]
    scored_df = score_documents(documents(spark, texts), model, passes=2)
    scores = {
        texts[doc_id]: score
        for doc_id, score in collect_by_id(scored_df, "score").items()
    }

    # Let s(w) = P(w | start) and e(w) = P(end | w). A one-word text has probability s(w) e(w), and
    # a two-word text has s(u) P(w | u) e(w). Requiring each P(. | u) to sum to one determines e.
    # Solve for e, then check that s also sums to one.
    ratios = np.array(
        [[10 ** (scores[f"{u} {w}"] - scores[u]) for w in words] for u in words]
    )
    inverse_end_probs = np.linalg.solve(np.eye(4) - ratios, np.ones(4))
    start_probs = np.array([10 ** scores[word] for word in words]) * inverse_end_probs
    assert start_probs.sum() + 10 ** scores[""] == pytest.approx(1, abs=1e-4)

    transition_probs = ratios * inverse_end_probs / inverse_end_probs[:, None]
    assert transition_probs[0, 1] > 0.98
    repeats_log_prob = 1_999 * math.log10(
        transition_probs[1, 0] * transition_probs[0, 1]
    )
    assert scores["a b " * 2_000] == pytest.approx(scores["a b"] + repeats_log_prob)


def test_model_fit_on_empty_input_scores_edge_case_rows(unruly):
    model = fit_language_model(unruly.limit(0), burn_in=0, samples=1)
    scored_df = score_documents(unruly, model, passes=1)
    token_counts = [(1, 81), (2, 81), (2, 81), (None, 81), (3, 1), (4, 1), (5, 150_001)]
    assert rows(scored_df) == multiset(
        *[(*row, 0, 0.0, 0.0, 1.0) for row in token_counts]
    )


def test_gibbs_sweep_unpickles_on_worker_without_package():
    worker_script = "import pickle, sys; sys.modules['aerotally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(_GibbsSweep),
        check=True,
    )


def test_word_sums_are_exact_with_row_count_independent_of_vocabulary_size(spark):
    texts = [random_text(seed % 15, 300) for seed in range(20)]
    blocks_df = bigrams.count_pairs(documents(spark, texts), 3)
    word_sums = language_model._sum_by_word(
        blocks_df, 3, lambda block: block.counts == 1
    ).toArrow()
    assert len(word_sums) == 9

    bigram_counts, expected = Counter(), {}
    for text in texts:
        bigram_counts.update(
            pairwise([0, *tokenize_words([text.encode()]).hashes.values.tolist(), 0])
        )
    for (context, word), count in bigram_counts.items():
        expected.setdefault(context, [0, 0, 0])[0] += count == 1
        expected.setdefault(word, [0, 0, 0])[1] += count == 1
        expected[word][2] += count
    actual = []
    for partition_id, record in language_model.WORD_SUM_LAYOUT.each(
        word_sums.to_batches()
    ):
        assert set(bigrams.get_slice_ids(record.word, 3)) == {partition_id}
        totals = np.column_stack((record.as_context, record.as_word, record.count))
        actual += zip(record.word.tolist(), totals.tolist())
    assert sorted(actual) == sorted(expected.items())


def test_sweep_coalesces_small_blocks_without_changing_samples(spark, monkeypatch):
    docs_df = documents(spark, [random_text(seed % 5, 200) for seed in range(20)])
    coalesced_model = fit_language_model(
        docs_df, burn_in=0, samples=1, tokens_per_block=150
    )
    assert (
        len(coalesced_model.seating.inputFiles())
        <= spark.sparkContext.defaultParallelism
    )

    monkeypatch.setattr(language_model, "REPEATED_PAIRS_PER_TASK", 1)
    per_block_model = fit_language_model(
        docs_df, burn_in=0, samples=1, tokens_per_block=150
    )
    assert len(per_block_model.seating.inputFiles()) == per_block_model.grid**2 == 36
    assert coalesced_model.seating.toArrow().sort_by(
        "part"
    ) == per_block_model.seating.toArrow().sort_by("part")


def test_model_size_per_bigram_is_bounded(spark):
    pairs = list(product(range(200), repeat=2))
    text = " ".join(f"w{context} w{word}" for context, word in pairs)
    model = fit_language_model(documents(spark, [text] * 2), burn_in=0, samples=1)
    assert model.pairs.toArrow().nbytes < 6 * len(pairs)
    assert model.seating.toArrow().nbytes < 8 * len(pairs)


def test_adjacent_blocks_are_counted_in_same_task(spark):
    grid_size = max(6, spark.sparkContext.defaultParallelism)
    blocks_df = bigrams.count_pairs(
        documents(spark, [random_text(0, 100 * grid_size**2)]), grid_size
    )
    block_ids, task_ids = zip(
        *sorted(blocks_df.selectExpr("part", "spark_partition_id()").collect())
    )
    assert block_ids == tuple(range(grid_size**2))
    assert list(task_ids) == sorted(task_ids)
    assert max(Counter(task_ids).values()) == 4


def test_scores_are_independent_of_pass_count_even_with_empty_passes(spark):
    model = fit_language_model(
        documents(spark, [random_text(0, 400)] * 2), burn_in=0, samples=1
    )
    for texts in ([None], [random_text(0, 400), random_text(1, 400)]):
        docs_df = documents(spark, texts)
        single_pass, multi_pass = (
            collect_by_id(score_documents(docs_df, model, n), "score") for n in (1, 4)
        )
        assert len(single_pass) == len(texts)
        assert multi_pass == pytest.approx(single_pass, rel=1e-12)


@pytest.mark.parametrize("size", [0, 1, 3_000])
def test_compact_layout_round_trips_large_counts_and_runs_spanning_rows(size):
    layout = CompactLayout(
        count=ByteEncodedCounts(), key=RunLengthEncoded(np.uint64), weight=np.float32
    )
    partition_ids = np.arange(size) % 3
    arrays = {
        "count": np.resize([0, 1, 254, 255, 256, 2**63 - 1, -1], size),
        "key": np.uint64(2**64 - 1) - np.arange(size, dtype=np.uint64) // 1_000 % 2,
        "weight": np.arange(size) / 4,
    }
    packed = layout.scatter(partition_ids, **arrays)
    assert len(packed) == min(size, 3)
    for name, values in arrays.items():
        values_by_row = [
            getattr(record, name).tolist() for _, record in layout.each([packed])
        ]
        assert values_by_row == [
            values[partition_ids == partition_id].tolist()
            for partition_id in range(len(packed))
        ]
        assert getattr(layout.gather(packed), name).tolist() == sum(values_by_row, [])


@pytest.mark.parametrize("kind", [np.int64, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 5_000, 40_000])
def test_lookup_indices_handles_collisions_and_missing_values(kind, size):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 2 * size + 3).view(kind)
    sorted_values = np.sort(values[:size])
    index_by_value = {
        value: index for index, value in enumerate(sorted_values.tolist())
    }
    expected = [index_by_value.get(value, size) for value in values.tolist()]
    assert bigrams.lookup_indices(sorted_values, values).tolist() == expected


@pytest.mark.parametrize("bits", [1, 53, 54, 63])
@pytest.mark.parametrize("size", [0, 1_000])
def test_keys_are_sorted_with_or_without_spare_bits(bits, size):
    keys = np.random.default_rng(0).integers(0, 2**bits, size)
    sorted_keys, sort_indices = bigrams.sort_with_indices(keys)
    assert sorted_keys.tolist() == keys[sort_indices].tolist() == sorted(keys.tolist())
    assert sorted(sort_indices.tolist()) == list(range(size))
