"""Tests for the vectorized tokenization, hashing and collision detection kernels."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.arrays import is_duplicated, mix64
from aerotally.llm.collisions import find_colliding_keys
from aerotally.llm.words import tokenize_words, text_shingles
from tests.llm.corpus import shingles_of, tokenize

TEXTS = st.lists(st.text("aAbé\x00 \n\t\u00a0", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = tokenize_words([text.encode() for text in texts]).hashes
    assert hashes.sizes.tolist() == [len(tokenize(text)) for text in texts]
    words = [word for text in texts for word in tokenize(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts, width):
    actual = text_shingles([text.encode() for text in texts], width)
    expected = [shingles_of(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    for row in range(1, len(texts)):
        assert len(set(actual.at(0)) & set(actual.at(row))) == len(
            expected[0] & expected[row]
        )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = [b"x" * offset + b"y" + b"x" * (40 - offset) for offset in range(41)] + [
        b"x" * 41,
        b"x" * 40,
    ]
    assert len(set(tokenize_words(words).hashes.values)) == len(words)


def test_is_duplicated_flags_every_occurrence():
    assert is_duplicated(mix64(np.array([3, 1, 3, 2, 3]))).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert is_duplicated(mix64(np.array([], int))).tolist() == []


def test_finds_colliding_keys_across_partitions_and_distributes_hot_key(spark):
    def extract_keys(batches):
        for batch in batches:
            yield {"key": mix64(batch["key"].to_numpy()), "id": batch["id"].to_numpy()}

    entries_df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", "if(id < 1501, 7, id % 1400) AS key"
    )
    key_counts = Counter(key for _, key in entries_df.collect())
    collisions_df = find_colliding_keys(
        entries_df, extract_keys, {"id": np.int64}, 4_000_000
    )
    actual = collisions_df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in actual) == [
        i for i, key in entries_df.collect() if key_counts[key] > 1
    ]
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3
