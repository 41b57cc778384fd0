"""Detect license statements by fuzzy matching against templates.

A statement can be a whole text, paragraph, line or sentence, so all four are compared. Each passage
is normalized to lowercase alphanumeric tokens and scored against the templates using the Dice
coefficient of their word bigram sets. Matching is a single column expression, so rows are processed
independently and without a shuffle.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.license_templates import TEMPLATES, LicenseTemplate

Bigram = tuple[str, str]

# Delimiter patterns for paragraphs, lines and sentences.
PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"\n|(?<=[.!?])\s")
NON_WORD = r"[^\p{L}\p{N}]+"
# Template words that are too common to be useful for prefiltering.
STOP_WORDS = frozenset(
    "a all an and any by in is it of or that the this to with you".split()
)
TEMPLATE_SCHEMA = "array<struct<license string, terms string, bigrams array<string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's doc_id, best match (``license``, ``terms``, ``dice``) and all ``licenses``.

    A passage matches its most similar template if the Dice coefficient is at least ``threshold``;
    ties go to the license id that sorts last. Text with no match, including null or empty text,
    gets nulls and an empty list. Duplicate rows and null ids get no special handling.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    matches_df = docs.select(
        "doc_id", _match_passages(templates, Fraction(str(threshold))).alias("found")
    )
    best_match = F.array_max("found")
    return matches_df.select(
        "doc_id",
        *(best_match[field].alias(field) for field in ("license", "terms", "dice")),
        F.array_sort(F.array_distinct("found.license")).alias("licenses"),
    )


def _match_passages(
    templates: Sequence[LicenseTemplate], threshold: Fraction
) -> Column:
    """Return an array of each passage's best match, omitting those below the threshold."""
    # To reach the threshold, a passage must contain at least this fraction of a template's bigrams,
    # and the sizes of the two sets must be within this ratio of each other.
    ratio = threshold / (2 - threshold)
    bigram_sets = [_template_bigrams(template.text) for template in templates]
    records = [
        {
            "license": template.license,
            "terms": template.terms,
            "bigrams": list(map(" ".join, bigrams)),
        }
        for template, bigrams in zip(templates, bigram_sets)
        if bigrams
    ]
    template_array = F.from_json(F.lit(json.dumps(records)), TEMPLATE_SCHEMA)

    def find_best_match(bigrams: Column) -> Column:
        def passes_size_filter(template: Column) -> Column:
            sizes = F.size(bigrams).cast("long"), F.size(template["bigrams"]).cast(
                "long"
            )
            return (
                F.least(*sizes) * ratio.denominator
                >= F.greatest(*sizes) * ratio.numerator
            )

        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
            license_cols = (
                template[field].alias(field) for field in ("license", "terms")
            )
            return F.struct(dice.alias("dice"), *license_cols)

        return F.array_max(
            F.transform(F.filter(template_array, passes_size_filter), score_template)
        )

    prefilter_bigrams = sorted(
        {
            bigram
            for bigrams in bigram_sets
            for bigram in _select_prefilter_bigrams(bigrams, ratio)
        }
    )

    def filter_candidates(texts: Column) -> Column:
        return F.filter(
            texts, lambda text: _contains_any_bigram(text, prefilter_bigrams)
        )

    def split_passages(text: Column) -> Column:
        return F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in PASSAGE_BREAKS)
        )

    candidate_texts = filter_candidates(F.array(F.lower("text")))
    passages = F.array_distinct(
        filter_candidates(F.flatten(F.transform(candidate_texts, split_passages)))
    )
    matches = F.transform(
        F.transform(F.transform(passages, _tokenize), _distinct_bigrams),
        find_best_match,
    )
    return F.filter(matches, lambda match: match["dice"] >= float(threshold))


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(text, NON_WORD), "")


def _distinct_bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    first_words = F.slice(words, 1, count)
    second_words = F.slice(words, 2, count)
    return F.array_distinct(
        F.zip_with(first_words, second_words, lambda a, b: F.concat_ws(" ", a, b))
    )


def _template_bigrams(text: str) -> list[Bigram]:
    return sorted(set(pairwise(re.findall(r"[^\W_]+", text.lower()))))


def _rarity(word: str) -> tuple[bool, int]:
    return word not in STOP_WORDS, len(word)


def _select_prefilter_bigrams(bigrams: list[Bigram], ratio: Fraction) -> list[Bigram]:
    """Select the template's rarest bigrams, one more than a matching passage can be missing.

    Every match contains at least one of them, so the prefilter has no false negatives.
    """
    max_missing = len(bigrams) - math.ceil(ratio * len(bigrams))
    return sorted(bigrams, key=lambda words: max(map(_rarity, words)))[
        -1 - max_missing :
    ]


def _contains_any_bigram(text: Column, bigrams: list[Bigram]) -> Column:
    """Check for any of the bigrams, searching for the rarer word first to skip most regex work."""
    patterns: dict[str, list[str]] = {}
    for bigram in bigrams:
        patterns.setdefault(max(bigram, key=_rarity), []).append(NON_WORD.join(bigram))
    conditions = [
        text.contains(word) & text.rlike("|".join(regexes))
        for word, regexes in patterns.items()
    ]
    return F.array_contains(F.array(F.lit(False), *conditions), True)
