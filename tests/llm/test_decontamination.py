"""Tests for benchmark decontamination, using a dynamic programming edit distance as reference."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm import queries
from aerotally.llm.cgk import infix_distance
from aerotally.llm.decontamination import drop_contaminated, find_benchmark_items
from aerotally.llm.tables import read_benchmark, read_documents
from tests.llm.corpus import collect_by_id, documents, apply_random_edits, random_text
from tests.support import frame, get_physical_plan, rows

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(0, 3)


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=80))
def test_infix_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_benchmark_leaks_flags_all_exact_matches_without_shuffle(spark, corpus_dir):
    items = [item for item in read_benchmark(spark, corpus_dir).collect() if item.text]
    texts = collect_by_id(read_documents(spark, corpus_dir), "text")
    leaks_df = queries.benchmark_leaks(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert leaks_df.count() == len(texts)
    for doc_id, contaminated, matches in leaks_df.collect():
        exact_match_ids = {
            item.item_id for item in items if item.text in (texts[doc_id] or "")
        }
        assert exact_match_ids <= {
            item_id for item_id, distance in matches if not distance
        }
        assert contaminated == bool(matches)
        for item_id, distance in matches:
            pattern, text = (
                re.findall(r"\w+", t.lower())
                for t in (dict(items)[item_id], texts[doc_id])
            )
            assert (
                distance == reference_edit_distance(pattern, text) <= len(pattern) // 5
            )


def test_meets_recall_target_at_max_edit_distance_without_false_positives(spark):
    items = [
        random_text(length, length)
        for length in (5, 9, 15, 22, 30, 41, 50, 64, 65, 150)
    ]
    texts, expected = [], set()
    for n in range(500):
        tokens = items[n % 10].split()
        edited_item = apply_random_edits(
            items[n % 10], len(tokens) // 5 + (n >= 400), n
        )
        texts.append(
            f"{random_text(1000 + n, n % 7)} {edited_item} {random_text(2000 + n, n % 3)}"
        )
        if (distance := reference_edit_distance(tokens, texts[-1].split())) <= len(
            tokens
        ) // 5:
            expected.add((n, n % 10, distance))
    matches_df = find_benchmark_items(
        documents(spark, texts), frame(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    actual = set(rows(matches_df.selectExpr("doc_id", "inline(matches)")))
    assert 400 <= len(expected) < 480
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_matching_is_unaffected_by_case_punctuation_and_block_size(spark):
    item = "What is the sum of seven and five, in words?"
    items = [
        (1, item),
        (1, item),
        (2, "Yes"),
        (3, None),
        (4, random_text(4, 30)),
        (5, random_text(5, 30)),
    ]
    texts = [
        f"{random_text(5, 30)} WHAT is\nthe sum of (seven) and five - in words {random_text(4, 30)}",
        "Yes",
    ]
    matches_df = find_benchmark_items(
        documents(spark, texts), frame(spark, BENCHMARK_SCHEMA, items), block_bytes=200
    )
    assert collect_by_id(matches_df, "matches") == {0: [(1, 0), (4, 0), (5, 0)], 1: []}


@pytest.mark.parametrize(
    "leak", [None, " ".join(random_text(5, 150_000).split()[-20:])], ids=["none", "end"]
)
def test_preserves_edge_case_rows_unless_contaminated(spark, unruly, leak):
    docs = unruly.selectExpr("*", "1 AS matches")
    clean_df = drop_contaminated(docs, frame(spark, BENCHMARK_SCHEMA, [(None, leak)]))
    assert rows(clean_df) == rows(docs.where("NOT doc_id <=> 5") if leak else docs)
