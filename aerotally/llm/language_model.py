"""Fit a hierarchical Pitman-Yor bigram language model (Teh, 2006) to a corpus.

The model uses the Chinese restaurant process representation. Each context word has a restaurant
for the tokens that follow it. Each of its tables is one customer in a shared parent restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep has two
steps: each bigram block resamples its table counts, then each vocabulary slice resamples the
parent's. A singleton bigram always has exactly one table, so sweeps skip it.

The parent's probabilities are resampled in each sweep, but their sum and the weight of the uniform
base are fixed at their expected values so that slices can be processed independently. All sampling
is seeded by sweep and by block or slice, so task retries are deterministic.
"""

from collections.abc import Iterator
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.llm import bigrams
from aerotally.llm.compact import CompactLayout, ByteEncodedCounts
from aerotally.llm.frames import prompt_shuffle_cleanup, compute_task_count
from aerotally.llm.packing import group_by_part, union_with_roles
from aerotally.llm.seating import PitmanYorParams
from aerotally.workspace import materialize_with_metrics, release

# A block's repeated bigrams, their current table counts and the sums over retained samples.
SEATING_LAYOUT = CompactLayout(
    **bigrams.MATRIX_FIELDS, tables=ByteEncodedCounts(), table_sums=ByteEncodedCounts()
)
# A vocabulary slice's sorted words. The total column holds their table count in the parent.
VOCABULARY_LAYOUT = CompactLayout(
    words=np.uint64,
    counts=ByteEncodedCounts(),
    # Number of singleton bigrams with the word as context and as second word, respectively.
    lone_tables=ByteEncodedCounts(),
    lone_customers=ByteEncodedCounts(),
    # Words in repeated bigrams, with this sweep's samples as context and as dish (second word).
    active=np.uint64,
    auxiliaries=np.float32,
    dish_weights=np.float32,
    # One row per retained sample: the word's table count as context, and its weight in the parent.
    sampled_tables=ByteEncodedCounts(),
    sampled_weights=np.float32,
)
# Per-word sums of a bigram value, as context and as second word, plus the word's count.
WORD_SUM_LAYOUT = CompactLayout(
    word=np.uint64,
    as_context=ByteEncodedCounts(),
    as_word=ByteEncodedCounts(),
    count=ByteEncodedCounts(),
)
# Task startup costs more than resampling a block, so batch blocks to about this many pairs.
REPEATED_PAIRS_PER_TASK = 500_000
CONTEXT_RESTAURANTS = PitmanYorParams(discount=0.8, strength=5.0)
PARENT_RESTAURANT = PitmanYorParams(discount=0.6, strength=10.0)


class LanguageModel(NamedTuple):
    """A fitted model: three distributed DataFrames plus small driver-side metadata."""

    pairs: DataFrame
    seating: DataFrame
    vocabulary: DataFrame
    grid: int
    tokens_per_block: int
    tokens: int
    distinct_tokens: int
    contexts: PitmanYorParams
    parent: PitmanYorParams
    # The parent's (customer count, table count) for each retained sample.
    parent_totals: list[tuple[int, int]]


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 3,
    samples: int = 3,
    contexts: PitmanYorParams = CONTEXT_RESTAURANTS,
    parent: PitmanYorParams = PARENT_RESTAURANT,
    seed: int = 0,
    tokens_per_block: int = bigrams.TOKENS_PER_BLOCK,
) -> LanguageModel:
    """Fit the model on every row's tokens: its ASCII-lowercased words followed by an end token.

    Retains the state of ``samples`` sweeps after ``burn_in``. Null text is treated as empty and
    yields only the end token, duplicate rows are counted each time, and ids are ignored. Empty
    input gives a model with only the unknown word. Results are deterministic across clusters.
    """
    if samples < 1 or not all(
        0 < p.discount < 1 and p.strength > 0 for p in (contexts, parent)
    ):
        raise ValueError(
            "A model needs a sample, discounts between 0 and 1 and positive strengths"
        )
    grid = bigrams.compute_grid_size(docs, tokens_per_block)
    with prompt_shuffle_cleanup(docs.sparkSession):
        pairs, num_tokens = _stored(bigrams.count_pairs(docs, grid))
        seating, num_repeated = _stored(_init_seating(pairs, contexts))
        vocabulary, vocab_size = _stored(_init_vocabulary(pairs, grid))
        num_tasks = min(
            grid**2,
            compute_task_count(
                docs.sparkSession, num_repeated, REPEATED_PAIRS_PER_TASK
            ),
        )

        parent_tables, parent_totals = vocab_size, []
        for iteration in range(burn_in + samples + 1):
            sweep = _GibbsSweep(
                contexts,
                parent,
                grid,
                vocab_size,
                (seed, iteration),
                iteration > burn_in,
            )
            if iteration:
                resampled = sweep.reseat_contexts(
                    seating, vocabulary, *parent_totals[-1], num_tasks
                )
                seating, _ = _stored(resampled, replacing=seating)
            resampled, metrics = materialize_with_metrics(
                sweep.reseat_parent(seating, vocabulary, parent_tables),
                customers="coalesce(sum(customers), 0)",
                tables="coalesce(sum(total), 0)",
            )
            release(vocabulary)
            vocabulary, parent_tables = resampled, metrics["tables"]
            parent_totals.append((metrics["customers"], parent_tables))
    dfs = (pairs, seating, vocabulary)
    sizes = (grid, tokens_per_block, num_tokens, vocab_size)
    return LanguageModel(*dfs, *sizes, contexts, parent, parent_totals[-samples:])


class _GibbsSweep(NamedTuple):
    """Parameters shared by all tasks in one Gibbs sweep."""

    contexts: PitmanYorParams
    parent: PitmanYorParams
    grid: int
    distinct_tokens: int
    seed: tuple[int, int]
    is_kept: bool

    def reseat_contexts(
        self,
        seating: DataFrame,
        vocabulary: DataFrame,
        customers: int,
        tables: int,
        num_tasks: int,
    ) -> DataFrame:
        """Resample each repeated bigram's table count, given the parent's state and totals."""
        base_weight = self.parent.new_table_weight(tables) / (self.distinct_tokens + 1)

        def resample_block(
            key: tuple, block_rows: pa.Table, slices: pa.Table
        ) -> pa.Table:
            if not len(block_rows):
                return block_rows
            part = key[0].as_py()
            block = SEATING_LAYOUT.gather(block_rows)
            context_slice, word_slice = (
                VOCABULARY_LAYOUT.in_role(slices, role)
                for role in ("contexts", "words")
            )
            auxiliaries = context_slice.auxiliaries[
                np.searchsorted(context_slice.active, block.contexts)
            ]
            weights = word_slice.dish_weights[
                np.searchsorted(word_slice.active, block.words)
            ]
            parent_probs = (weights.astype(float) + base_weight) / (
                self.parent.strength + customers
            )
            rows, columns = bigrams.get_pair_indices(block)
            rates = auxiliaries[rows] * parent_probs[columns]
            block.tables = self.contexts.draw_tables(
                block.counts, rates, self._random(0, part)
            )
            block.table_sums = block.table_sums + self.is_kept * block.tables
            return SEATING_LAYOUT.pack(part, **vars(block))

        def replicate_to_blocks(block_id_expr: str, value_col: str) -> DataFrame:
            blocks = (
                f"transform(sequence(0, {self.grid - 1}), other -> {block_id_expr})"
            )
            return vocabulary.selectExpr(
                f"explode({blocks}) AS part", "active", value_col
            )

        replicated_slices = union_with_roles(
            contexts=replicate_to_blocks(f"part * {self.grid} + other", "auxiliaries"),
            words=replicate_to_blocks(f"other * {self.grid} + part", "dish_weights"),
        )
        blocks, slices = (
            group_by_part(df, num_tasks) for df in (seating, replicated_slices)
        )
        return blocks.cogroup(slices).applyInArrow(
            resample_block, SEATING_LAYOUT.schema
        )

    def reseat_parent(
        self, seating: DataFrame, vocabulary: DataFrame, tables: int
    ) -> DataFrame:
        """Resample parent table counts and per-word variables, given the context table counts."""
        rate = self.parent.draw_auxiliary(tables, self._random(1, 0)) / (
            self.distinct_tokens + 1
        )

        def resample_slice(
            key: tuple, slice_rows: pa.Table, sums: pa.Table
        ) -> pa.Table:
            part = key[0].as_py()
            vocab = VOCABULARY_LAYOUT.gather(slice_rows)
            rng = self._random(2, part)
            vocab.active, word_sums = _sort_by_word(sums)
            active_indices = np.searchsorted(vocab.words, vocab.active)
            context_tables = vocab.lone_tables.copy()
            customers = vocab.lone_customers.copy()
            context_tables[active_indices] += word_sums.as_context
            customers[active_indices] += word_sums.as_word

            parent_tables = self.parent.draw_tables(
                customers, np.full(len(customers), rate), rng
            )
            weights = customers - self.parent.discount * parent_tables
            vocab.auxiliaries = self.contexts.draw_auxiliary(
                context_tables[active_indices], rng
            )
            vocab.dish_weights = rng.gamma(weights[active_indices])
            if self.is_kept:
                vocab.sampled_tables = np.append(vocab.sampled_tables, context_tables)
                vocab.sampled_weights = np.append(vocab.sampled_weights, weights)
            packed = VOCABULARY_LAYOUT.pack(part, parent_tables.sum(), **vars(vocab))
            return packed.append_column("customers", pa.array([customers.sum()]))

        sums = _sum_by_word(
            seating.drop("table_sums"), self.grid, lambda block: block.tables
        )
        slices, sums = (
            group_by_part(df, self.grid) for df in (vocabulary, sums.drop("count"))
        )
        return slices.cogroup(sums).applyInArrow(
            resample_slice, f"{VOCABULARY_LAYOUT.schema}, customers long"
        )

    def _random(self, step: int, part: int) -> np.random.Generator:
        return np.random.default_rng([*self.seed, step, part])


def _stored(df: DataFrame, replacing: DataFrame | None = None) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        df, total="coalesce(sum(total), 0)"
    )
    if replacing is not None:
        release(replacing)
    return materialized, metrics["total"]


def _init_seating(pairs: DataFrame, params: PitmanYorParams) -> DataFrame:
    """Initialize the table counts of repeated bigrams from their expected power law."""

    def init_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in bigrams.BLOCK_LAYOUT.each(batches):
            repeated = bigrams.filter_pairs(block, block.counts > 1)
            repeated.tables = np.floor(repeated.counts**params.discount)
            repeated.table_sums = np.zeros_like(repeated.counts)
            yield from SEATING_LAYOUT.pack(
                part, len(repeated.counts), **vars(repeated)
            ).to_batches()

    return pairs.mapInArrow(init_blocks, SEATING_LAYOUT.schema)


def _init_vocabulary(pairs: DataFrame, grid: int) -> DataFrame:
    """Initialize the vocabulary with one parent table per word."""

    def init_slice(key: tuple, sums: pa.Table) -> pa.Table:
        words, word_sums = _sort_by_word(sums)
        arrays = dict.fromkeys(VOCABULARY_LAYOUT.types, ()) | {
            "words": words,
            "counts": word_sums.count,
            "lone_tables": word_sums.as_context,
            "lone_customers": word_sums.as_word,
        }
        return VOCABULARY_LAYOUT.pack(key[0].as_py(), len(words), **arrays)

    sums = _sum_by_word(pairs, grid, lambda block: block.counts == 1)
    return group_by_part(sums, grid).applyInArrow(init_slice, VOCABULARY_LAYOUT.schema)


def _sum_by_word(blocks: DataFrame, grid: int, value_fn) -> DataFrame:
    """Aggregate into ``WORD_SUM_LAYOUT`` rows with one entry per word and its slice as ``part``.

    Each slice is aggregated in ``grid`` buckets to keep a group the size of one block's vocabulary.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block in SEATING_LAYOUT.each(batches):
            words = np.concatenate((block.contexts, block.words))
            rows, columns = bigrams.get_pair_indices(block)
            columns += len(block.contexts)
            values = value_fn(block)
            yield WORD_SUM_LAYOUT.scatter(
                bigrams.get_slice_ids(words, grid * grid),
                word=words,
                as_context=np.bincount(rows, values, len(words)),
                as_word=np.bincount(columns, values, len(words)),
                count=np.bincount(columns, block.counts, len(words)),
            )

    def merge_partial_sums(key: tuple, rows: pa.Table) -> pa.Table:
        arrays = vars(WORD_SUM_LAYOUT.gather(rows))
        words, word_indices = bigrams.encode(arrays.pop("word"))
        sums = {
            name: np.bincount(word_indices, values) for name, values in arrays.items()
        }
        return WORD_SUM_LAYOUT.pack(key[0].as_py() // grid, word=words, **sums)

    partial_sums = blocks.mapInArrow(compute_partial_sums, WORD_SUM_LAYOUT.schema)
    return partial_sums.groupBy("part").applyInArrow(
        merge_partial_sums, WORD_SUM_LAYOUT.schema
    )


def _sort_by_word(sums: pa.Table) -> tuple[np.ndarray, SimpleNamespace]:
    """Unpack word sums and return the sorted words and the other arrays in the same order."""
    arrays = vars(WORD_SUM_LAYOUT.gather(sums))
    # Words are already sorted within each row, so a stable sort only has to merge the runs.
    order = np.argsort(arrays["word"], kind="stable")
    sorted_arrays = {name: values[order] for name, values in arrays.items()}
    return sorted_arrays.pop("word"), SimpleNamespace(**sorted_arrays)
