"""Fixtures for the sample, edge-case and empty corpus datasets."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import DOCUMENTS_SCHEMA, apply_random_edits, random_text
from tests.support import arrow_table, frame

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É É",
    "é é",
    "four words only here",
    "no\u00a0break\u2003space \x00 nul\x00 \x00\x00 😀 \x1c",
    "x" * 50_000,
    "x" * 49_999 + "y",
    "ha " * 400,
    "#*$%&|<> " * 30,
    "same line\nsame line\nsame line \n\n \n\n \r\nsame line\r\n" + random_text(1, 40),
    random_text(2, 8) + " " + random_text(3, 37) + " " + random_text(2, 8),
    random_text(2, 8) + " " + random_text(3, 38) + " " + random_text(2, 8),
    random_text(4, 19),
    random_text(4, 20),
    random_text(5, 3_000),
    apply_random_edits(random_text(5, 3_000), 30, seed=0),
    *[random_text(6, 60)] * 3,
]
# Names of the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """row serial hash position counts limits document cell rate fitted axis_0 key node
    label shingles shared spans removal part total bloom decision found a.b Value""".split()


def write_corpus_folder(output_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus_folder(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (
                (i - 5) * 10**17 // 3,
                text,
                [None, "en"][i % 2],
                [None, "a", ""][i % 3],
                None,
            )
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        pages=[
            (1, None, None),
            (2, "x", ""),
            (3, "http://a/", "<article>é 😀</article>"),
        ],
        benchmark=[(1, None), (2, ""), (None, random_text(6, 30))],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus_folder(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def unruly(spark):
    """Documents with null and duplicate IDs, null values, a huge text and many extra columns."""
    rows = [
        (1, random_text(1, 80), "en", "web", 0),
        (2, random_text(1, 80), "en", "web", 0),
        (2, random_text(1, 80), "en", "web", 0),
        (None, random_text(1, 80), None, None, None),
        (3, None, "en", None, None),
        (4, "", None, "web", 0),
        (5, random_text(5, 150_000), "en", "web", 0),
    ]
    extra_cols = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return frame(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *extra_cols)
