"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All but the last only filter rows; the last adds ``shard`` and
``slot``, replacing any existing columns with those names. Other extra columns pass through.

The first stage drops null, empty and very short texts. Long texts are not truncated. Nulls in other
columns are treated as regular values, identical rows are kept or dropped together, and the lowest
ID is kept among near-duplicates. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from aerotally.llm.decontamination import drop_contaminated
from aerotally.llm.jaccard_join import drop_near_duplicates
from aerotally.llm.mixing import classify_topic, mix_documents
from aerotally.llm.quality import filter_by_quality
from aerotally.llm.queries import MIXTURE_TARGETS, NUM_SHARDS
from aerotally.llm.sharding import assign_shards, write_shards
from aerotally.llm.tables import read_benchmark, read_documents
from aerotally.session import build_session
from aerotally.workspace import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens to match the target mixture of sources, languages and topics."""
    return mix_documents(docs, MIXTURE_TARGETS, derived={"topic": classify_topic()})


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
