"""Queries that run each corpus operator on a data directory, with one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import extraction, licenses, mixing, quality, sharding
from aerotally.llm.decontamination import find_benchmark_items
from aerotally.llm.frames import utf8_bytes
from aerotally.llm.jaccard_join import find_near_duplicate_groups
from aerotally.llm.language_model import fit_language_model
from aerotally.llm.passages import remove_repeated_passages
from aerotally.llm.perplexity import score_documents
from aerotally.llm.tables import read_benchmark, read_documents, read_pages
from aerotally.workspace import release

NUM_SHARDS = 16
# Smoothing exponents: flatten the source distribution strongly, and language and topic slightly.
MIXTURE_TARGETS = {"source": 0.3, "lang": 0.8, "topic": 0.9}


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verifying the shards.

    ``law`` names the balancing strategy, which is by row count. With this strategy, adding a shard
    moves rows between all shards, so ``grown_shard`` is null. Duplicate texts are not co-located.
    """
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(utf8_bytes()).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(digests, NUM_SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_pages(spark, data_dir)
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and draw for a rebalanced sample of half the tokens."""
    docs = read_documents(spark, data_dir).withColumn("topic", mixing.classify_topic())
    return mixing.build_mixture_plan(docs, MIXTURE_TARGETS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and edit distances."""
    docs_with_matches = find_benchmark_items(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return docs_with_matches.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted with a 1/7 holdout split."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = fit_language_model(docs.where(~held_out))
    scores = score_documents(docs, model)
    release(model.pairs, model.seating, model.vocabulary)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality rules."""
    return quality.evaluate_quality(read_documents(spark, data_dir))
