"""Document perplexity scoring with a fitted language model.

The model is too large to broadcast, so each token is shuffled to the model block that holds its
bigram, and each block emits partial sums per document. To handle skew, such as from a very frequent
bigram, overloaded blocks are replicated across as many tasks as needed.
"""

from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm import bigrams
from aerotally.llm.arrays import Lists, find_sorted_indices, expand_ranges, is_run_start
from aerotally.llm.compact import CompactLayout, ByteEncodedCounts, RunLengthEncoded
from aerotally.llm.frames import prompt_shuffle_cleanup, compute_task_count, utf8_bytes
from aerotally.llm.language_model import (
    SEATING_LAYOUT,
    VOCABULARY_LAYOUT,
    LanguageModel,
)
from aerotally.llm.packing import (
    Arrays,
    coalesce_batches,
    group_by_part,
    union_with_roles,
)
from aerotally.workspace import materialize

TOKEN_LAYOUT = CompactLayout(
    context=np.uint64, word=np.uint64, document=RunLengthEncoded(np.int64)
)
SUM_TYPES = {
    "ends": np.int64,
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": np.float64,
    "score": np.float64,
}
SUM_LAYOUT = CompactLayout(
    document=np.int64,
    **SUM_TYPES | dict.fromkeys(("ends", "n_tokens", "n_known"), ByteEncodedCounts()),
)


def score_documents(
    docs: DataFrame, model: LanguageModel, passes: int = 3
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each row.

    ``score`` is the log10 probability of the whole text, with each token's predictive probability
    averaged over the model's samples. ``base_score`` is the same quantity under a unigram baseline
    with add-one smoothing, and ``n_known`` counts in-vocabulary tokens. Model blocks are processed
    over ``passes`` scans of the texts, which reduces the size of each shuffle by that factor.

    A null text is treated as empty and has only the end-of-text token. Rows with a null id are also
    scored. Rows that share an id must be duplicates, and get the same scores.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
        "document"
    )
    texts = docs.select(doc_key, utf8_bytes())
    with prompt_shuffle_cleanup(docs.sparkSession):
        replicas = -(
            -_count_tokens_per_block(texts, model.grid) // (2 * model.tokens_per_block)
        )
        # Give each pass a contiguous range of blocks so it can skip the other bigram files.
        pass_ids = np.arange(len(replicas)) * passes // len(replicas)
        tasks_by_pass = (
            expand_ranges(np.zeros_like(replicas), replicas * (pass_ids == i))
            for i in range(passes)
        )
        partial_sums = [
            materialize(_aggregate_document_scores(texts, model, tasks))
            for tasks in tasks_by_pass
        ]

    grouped = reduce(DataFrame.union, partial_sums).groupBy("document")
    per_copy = {name: F.sum(name) / F.sum("ends") for name in SUM_TYPES}
    scores = grouped.agg(
        *(per_copy[name].cast("long").alias(name) for name in ("n_tokens", "n_known")),
        *(per_copy[name].alias(name) for name in ("base_score", "score")),
        F.pow(F.lit(10), -F.sum("score") / F.sum("n_tokens")).alias("perplexity"),
    )
    return docs.select("doc_id", doc_key).join(scores, "document").drop("document")


def _count_tokens_per_block(texts: DataFrame, grid_size: int) -> np.ndarray:
    """Return the number of tokens to score in each model block."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(grid_size * grid_size, np.int64)
        for pairs in bigrams.extract_pairs(batches):
            np.add.at(
                counts,
                bigrams.get_block_ids(pairs["context"], pairs["word"], grid_size),
                1,
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["block", "tokens"]
        )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "block long, tokens long"
    )
    blocks, tokens = partial_counts.groupBy("block").sum("tokens").toArrow().columns
    return np.bincount(
        blocks.to_numpy(), tokens.to_numpy(), grid_size * grid_size
    ).astype(np.int64)


def _aggregate_document_scores(
    texts: DataFrame, model: LanguageModel, tasks: Lists
) -> DataFrame:
    """Sum token scores per document over the blocks that have at least one task in ``tasks``."""
    grid_size = model.grid
    num_parts = max(len(tasks.values), 1)
    num_reducers = min(
        num_parts,
        compute_task_count(texts.sparkSession, num_parts, bigrams.BLOCKS_PER_TASK),
    )
    model_params = model._replace(pairs=None, seating=None, vocabulary=None)

    def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        replicas = tasks.sizes
        for pairs in bigrams.extract_pairs(batches):
            blocks = bigrams.get_block_ids(pairs["context"], pairs["word"], grid_size)
            indices = np.flatnonzero(replicas[blocks])
            selected = {name: values[indices] for name, values in pairs.items()}
            selected["part"] = (
                tasks.bounds[blocks[indices]]
                + selected["document"] % replicas[blocks[indices]]
            )
            yield selected

    def scatter_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in coalesce_batches(assign_partitions(batches)):
            yield TOKEN_LAYOUT.scatter(pairs.pop("part"), **pairs)

    def score_partition(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        tokens = TOKEN_LAYOUT.gather(rows)
        sums = _sum_by_document(
            tokens.document, _score_tokens(tokens, model_rows, model_params)
        )
        return pa.Table.from_batches(
            [SUM_LAYOUT.scatter(sums["document"] % num_parts, **sums)]
        )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        partial_sums = vars(SUM_LAYOUT.gather(rows))
        return pa.table(_sum_by_document(partial_sums.pop("document"), partial_sums))

    tokens = group_by_part(
        texts.mapInArrow(scatter_tokens, TOKEN_LAYOUT.schema), num_parts
    )
    cogrouped = tokens.cogroup(group_by_part(_partition_model(model, tasks), num_parts))
    return group_by_part(
        cogrouped.applyInArrow(score_partition, SUM_LAYOUT.schema), num_reducers
    ).applyInArrow(
        merge_partial_sums,
        "document long, ends long, n_tokens long, n_known long, base_score double, score double",
    )


def _partition_model(model: LanguageModel, tasks: Lists) -> DataFrame:
    """Replicate model rows to the tasks that need them, tagging each row with its ``role``."""
    assignments = pa.table(
        {"task": np.arange(len(tasks.values), dtype=np.int32), "block": tasks.owners}
    )
    # Spark knows the size of a local table, so it broadcasts it only when it is small enough.
    assignments = model.pairs.sparkSession.createDataFrame(assignments)
    first = tasks.owners.min(initial=model.grid**2)
    last = tasks.owners.max(initial=0)
    vocabulary = model.vocabulary.select(
        "part", "words", "counts", "sampled_tables", "sampled_weights"
    )

    def replicate(df: DataFrame, part_expr: str) -> DataFrame:
        return df.join(assignments, F.expr(f"part = {part_expr}")).withColumn(
            "part", F.col("task")
        )

    return union_with_roles(
        pairs=replicate(model.pairs.where(f"part BETWEEN {first} AND {last}"), "block"),
        seating=replicate(model.seating.select("part", "table_sums"), "block"),
        contexts=replicate(
            vocabulary.drop("sampled_weights"), f"block DIV {model.grid}"
        ),
        words=replicate(vocabulary.drop("sampled_tables"), f"block % {model.grid}"),
    )


def _score_tokens(
    tokens: SimpleNamespace, model_rows: pa.Table, model: LanguageModel
) -> Arrays:
    def append_zero(values: np.ndarray) -> np.ndarray:
        """Append 0 as the default value for lookups of unknown words or bigrams."""
        return np.append(values, 0.0)

    pairs = bigrams.BLOCK_LAYOUT.in_role(model_rows, "pairs")
    seating = SEATING_LAYOUT.in_role(model_rows, "seating")
    contexts, words = (
        VOCABULARY_LAYOUT.in_role(model_rows, role) for role in ("contexts", "words")
    )
    num_samples = len(model.parent_totals)
    mean_tables = np.ones(len(pairs.counts))
    mean_tables[pairs.counts > 1] = seating.table_sums / num_samples
    discounted_counts = append_zero(
        pairs.counts - model.contexts.discount * mean_tables
    )

    # Score each distinct bigram once. All out-of-vocabulary words share the last index.
    word_ids = bigrams.lookup_indices(words.words, tokens.word)
    keys, order = bigrams.sort_with_indices(
        bigrams.encode_pair_keys(
            bigrams.lookup_indices(contexts.words, tokens.context),
            word_ids,
            words.words,
        )
    )
    keys, run_lengths = bigrams.run_length_encode(keys)
    model_keys = bigrams.encode_pair_keys(
        *bigrams.reindex_pairs(pairs, contexts.words, words.words), words.words
    )
    weights = discounted_counts[find_sorted_indices(model_keys, keys)]

    context, word = bigrams.decode_pair_keys(keys, words.words)
    for context_tables, word_weights, (customers, tables) in zip(
        np.split(contexts.sampled_tables, num_samples),
        np.split(words.sampled_weights, num_samples),
        model.parent_totals,
    ):
        base_weight = model.parent.new_table_weight(tables) / (
            model.distinct_tokens + 1
        )
        parent_probs = (append_zero(word_weights) + base_weight) / (
            model.parent.strength + customers
        )
        backoff_weights = (
            model.contexts.new_table_weight(append_zero(context_tables)) / num_samples
        )
        weights += backoff_weights[context] * parent_probs[word]

    weights /= (model.contexts.strength + append_zero(contexts.counts))[context]
    scores = np.empty(len(order))
    scores[order] = np.log10(weights).repeat(run_lengths)
    unigram_probs = (append_zero(words.counts) + 1) / (
        model.tokens + model.distinct_tokens + 1
    )
    return {
        "ends": tokens.word == bigrams.BOUNDARY_TOKEN,
        "n_tokens": np.ones(len(word_ids), bool),
        "n_known": word_ids < len(words.words),
        "base_score": np.log10(unigram_probs)[word_ids],
        "score": scores,
    }


def _sum_by_document(doc_ids: np.ndarray, metrics: Arrays) -> Arrays:
    # A document's tokens arrive contiguously, so one lookup per run is enough.
    run_starts = np.flatnonzero(is_run_start(doc_ids))
    unique_ids, indices = bigrams.encode(doc_ids[run_starts])
    sums = {
        name: np.bincount(
            indices, np.add.reduceat(metrics[name], run_starts, dtype=dtype)
        ).astype(dtype)
        for name, dtype in SUM_TYPES.items()
    }
    return {"document": unique_ids, **sums}
