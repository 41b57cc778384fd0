"""Tests for license detection against a brute-force comparison of passages and templates."""

import re
import textwrap
from itertools import pairwise

import pytest

from aerotally.llm import queries
from aerotally.llm.license_templates import PARAGRAPHS, TEMPLATES, LicenseTemplate
from aerotally.llm.licenses import scan_licenses
from aerotally.llm.tables import read_documents
from tests.llm.corpus import collect_by_id, documents, apply_random_edits, random_text
from tests.support import multiset, get_physical_plan, rows


def extract_bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


TEMPLATE_BIGRAMS = [
    (extract_bigrams(template.text), template.license) for template in TEMPLATES
]


def best_match(passage: str) -> tuple[float, str]:
    bigrams = extract_bigrams(passage)
    return max(
        (2 * len(bigrams & template) / (len(bigrams) + len(template)), name)
        for template, name in TEMPLATE_BIGRAMS
    )


def test_document_licenses_detects_license_lines_without_python_udf_or_shuffle(
    spark, corpus_dir
):
    def detect_licenses(text):
        matches = map(best_match, (text or "").split("\n"))
        return sorted({name for dice, name in matches if dice >= 0.8})

    result_df = queries.document_licenses(spark, corpus_dir)
    texts = collect_by_id(read_documents(spark, corpus_dir), "text")
    assert collect_by_id(result_df, "licenses") == {
        doc_id: detect_licenses(text) for doc_id, text in texts.items()
    }
    assert not re.search("Python|Exchange", get_physical_plan(result_df))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    normalized_templates = [
        re.sub(r"[.!?\s]+", " ", template.text) for template in TEMPLATES
    ]
    texts = [
        apply_random_edits(text, edits, edits)
        for text in normalized_templates
        for edits in range(4)
    ]
    matches = [
        match if match[0] >= threshold else (None, None)
        for match in map(best_match, texts)
    ]
    result_df = scan_licenses(documents(spark, texts), threshold=threshold)
    expected = [(doc_id, *match) for doc_id, match in enumerate(matches)]
    assert rows(result_df, "doc_id", "dice", "license") == multiset(*expected)


def test_detects_license_in_wrapped_comment_or_inline_sentence(spark):
    header = "\n".join(
        f" * {line}" for line in textwrap.wrap(PARAGRAPHS["GPL-3.0"], 30)
    )
    texts = [
        f"/* {random_text(1, 40)}\n *\n{header}\n */\n{random_text(2, 90)}",
        f"{random_text(3, 20_000)}. RELEASED under the (MIT) license! More words\nAll rights reserved.",
        f"{random_text(5, 20)} got a driving license under the new rules.",
    ]
    licenses_by_id = collect_by_id(scan_licenses(documents(spark, texts)), "licenses")
    assert licenses_by_id == {0: ["GPL-3.0"], 1: ["MIT", "Proprietary"], 2: []}


def test_breaks_ties_by_greatest_license_id(spark):
    templates = [LicenseTemplate(name, "own", "same short wording") for name in "BCA"]
    templates.append(LicenseTemplate("D", "own", ""))
    result_df = scan_licenses(documents(spark, ["Same short wording."]), templates)
    assert rows(result_df) == multiset((0, "C", "own", 1.0, ("C",)))


def test_detects_no_license_in_edge_case_rows(unruly):
    expected = [
        (row.doc_id, None, None, None, ()) for row in unruly.select("doc_id").collect()
    ]
    assert rows(scan_licenses(unruly)) == multiset(*expected)
