"""Tests for paragraph and passage deduplication."""

import random
from collections import defaultdict

import numpy as np
import pytest

from aerotally.llm import queries
from aerotally.llm.arrays import Lists, mix64, expand_ranges
from aerotally.llm.minhash import tune_banding
from aerotally.llm.passages import remove_repeated_passages
from aerotally.llm.tables import read_documents
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
    shingles_of,
    tokenize,
)
from tests.support import multiset, frame, rows


def find_duplicate_passage_doc_ids(texts: dict, length: int) -> set:
    doc_ids_by_hash = defaultdict(set)
    for doc_id, text in texts.items():
        words = tokenize(text)
        for start in range(len(words) - length + 1):
            doc_ids_by_hash[hash(tuple(words[start : start + length]))].add(doc_id)
    return {doc_id for ids in doc_ids_by_hash.values() for doc_id in ids - {min(ids)}}


def test_removes_duplicate_fifty_word_passages_and_preserves_unique_texts(
    spark, corpus_dir
):
    texts = collect_by_id(read_documents(spark, corpus_dir), "text")
    result = queries.texts_without_repeats(spark, corpus_dir).collect()
    changed_ids = {row.doc_id for row in result if row.text != texts[row.doc_id]}
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert (
        find_duplicate_passage_doc_ids(texts, 50)
        <= changed_ids
        <= find_duplicate_passage_doc_ids(texts, 20)
    )
    for row in result:
        original = texts[row.doc_id]
        removed_words = [
            word
            for start, stop in row.removed
            for word in tokenize(original[start:stop])
        ]
        assert len(removed_words) == row.n_removed_words
        assert sorted(removed_words + tokenize(row.text)) == sorted(tokenize(original))


def test_paragraph_deduplication_matches_brute_force_components(spark):
    lines = [
        apply_random_edits(random_text(n % 6, 200), 1 + n % 5, n) for n in range(48)
    ]
    texts = [
        f"{random_text(100 + n, 10)}\n{line}\n{random_text(200 + n, 60)}"
        for n, line in enumerate(lines)
    ]
    components = brute_force_components(dict(enumerate(map(shingles_of, lines))))
    assert 6 < len(set(components.values())) < 40
    cleaned_texts = collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "text"
    )
    line_removed_ids = {n for n, text in cleaned_texts.items() if text.count("\n") == 1}
    assert line_removed_ids == {
        n for n, component_id in components.items() if component_id < n
    }
    assert all(
        cleaned_texts[n] == f"{random_text(100 + n, 10)}\n{random_text(200 + n, 60)}"
        for n in line_removed_ids
    )


def test_detects_passages_inside_paragraphs_and_across_short_lines(spark):
    rng, texts = random.Random(0), []
    for n in range(30):
        passage = random_text(n, 50).split()
        reformatted = "".join(word.upper() + rng.choice("   \n") for word in passage)
        texts.append(
            f"{random_text(100 + n, 90)} {' '.join(passage)} {random_text(200 + n, 70)}"
        )
        texts.append(
            f"{random_text(300 + n, 90)} {reformatted.replace('É', 'é').replace('Ö', 'ö')}end"
        )
    removed_counts = collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "n_removed_words"
    )
    assert all(
        40 <= count <= 50 if n % 2 else count == 0
        for n, count in removed_counts.items()
    )


def test_preserves_short_boilerplate_and_duplicates_within_document(spark):
    texts = [
        f"{random_text(0, 39)}\n{random_text(n, 60)}\n{random_text(n, 60)}"
        for n in range(1, 4)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, texts))
    assert collect_by_id(cleaned_df, "text") == dict(enumerate(texts))


def test_deduplication_preserves_columns_and_empties_only_later_duplicates(unruly):
    cleaned_df = remove_repeated_passages(unruly).select(
        *(f"`{name}`" for name in unruly.columns)
    )
    assert rows(cleaned_df.where("NOT doc_id <=> 2")) == rows(
        unruly.where("NOT doc_id <=> 2")
    )
    assert rows(cleaned_df.where("doc_id = 2"), "text", "spans") == multiset(
        *[("", "spans")] * 2
    )


def test_texts_sharing_doc_id_are_deduplicated_independently(spark):
    passage = random_text(0, 60)
    body = random_text(1, 90)
    unrelated_text = random_text(2, 70)
    input_rows = [
        (1, passage),
        (2, f"{passage}\n{body}"),
        (2, f"{body}\n{passage}"),
        (2, unrelated_text),
    ]
    cleaned_df = remove_repeated_passages(
        frame(spark, "doc_id int, text string", input_rows)
    )
    expected = [(1, passage, 0), (2, body, 60), (2, body, 60), (2, unrelated_text, 0)]
    assert rows(cleaned_df, "doc_id", "text", "n_removed_words") == multiset(*expected)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_tuned_banding_meets_target_recall_at_threshold(recall):
    banding = tune_banding(0.8, recall)
    assert (
        banding.recall(0.8)
        >= recall
        > banding._replace(bands=banding.bands - 1).recall(0.8)
    )
    # Build pairs of 90-element sets with 80 elements in common (Jaccard similarity 0.8).
    element_sets = expand_ranges(
        np.arange(8000) // 2 * 100 + np.arange(8000) % 2 * 10, np.full(8000, 90)
    )
    band_keys = banding.keys(Lists(mix64(element_sets.values + 1), element_sets.bounds))
    assert (band_keys[0::2] == band_keys[1::2]).any(axis=1).mean() >= 1 - 2 * (
        1 - recall
    )
    assert not (band_keys[2::2] == band_keys[1:-1:2]).any()
