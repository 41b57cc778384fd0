"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Mapping
from fractions import Fraction
from importlib import resources
from itertools import combinations
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import SPARK_TYPES, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an ber ca do el fi go hu in jo ka lu mé no ö pa qui ro sa tu".split()
LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have negligible overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        num_removed, num_added = rng.choice(((1, 1), (1, 0), (0, 1)))
        words[position : position + num_removed] = [f"new{seed}x{position}"] * num_added
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with one language and source, and IDs starting at 0."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", "web", 0) for i, text in enumerate(texts)],
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())


def tokenize(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE_TABLE))


def shingles_of(text: str | None, width: int = 5) -> set:
    """Return the distinct word shingles. A non-blank text under ``width`` words is one shingle."""
    words = tokenize(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(sets: Mapping, threshold: Fraction = Fraction(4, 5)) -> dict:
    """Map each key to the minimum of its connected component, by all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for (key_a, a), (key_b, b) in combinations(sets.items(), 2):
        low, high = sorted((labels[key_a], labels[key_b]))
        if low != high and a and len(a & b) >= threshold * len(a | b):
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def assert_matches_sql_file(df: DataFrame, sql_file: str, data_dir: str) -> None:
    """Assert that ``df`` matches each column of a bundled SQL query by name, type and value."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    connection.execute(
        f"CREATE VIEW documents AS FROM '{Path(data_dir) / 'documents.parquet'}'"
    )
    expected = connection.sql(
        (resources.files("aerotally.llm") / "sql" / sql_file).read_text()
    )
    actual = df.select(expected.columns)
    assert [dtype for _, dtype in actual.dtypes] == [
        SPARK_TYPES[str(t)] for t in expected.types
    ]
    expected_rows = [
        pytest.approx(row, rel=1e-9) for row in sorted(expected.fetchall())
    ]
    assert sorted(map(tuple, actual.collect())) == expected_rows
