"""Sample documents to match target token shares by source, language and topic.

Targets are specified per dimension. Iterative proportional fitting, or raking (Deming and Stephan,
1940), finds a sampling rate for each cell (combination of values) that satisfies all targets at
once. Only the cell table is iterated on; the documents are aggregated once and then filtered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import WORD_PATTERN, unique_column_name
from aerotally.workspace import materialize, materialize_with_metrics, release

# Either a weight per value, or an exponent applied to each value's token count to get its weight:
# 0 gives equal shares and 1 preserves the original distribution.
Target = Mapping[str | None, float] | float

# Keywords that indicate broad topics, for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "correspondence": ("@", "Dear "),
}


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def classify_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the first topic with a keyword in the text, defaulting to ``general``."""
    matches = [
        F.when(F.col("text").contains(keyword), topic)
        for topic, topic_keywords in keywords.items()
        for keyword in topic_keywords
    ]
    return F.coalesce(*matches, F.lit("general"))


def fit_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count: Column,
    token_share: float = 0.5,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Return ``tokens`` and a fitted ``rate`` per ``cell`` (an array of target column values).

    The sample targets ``token_share`` of all tokens. Rates are capped at 1, so a value with too few
    tokens is fully sampled and falls short of its target. Null is treated as a regular value, and
    values missing from a mapping get rate 0. The fit converges when no rate changes by more than
    ``tolerance`` in an iteration. If targets conflict, the last one takes precedence.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("Mixing needs a target, and a token share above 0 and up to 1")
    cells, metrics = materialize_with_metrics(
        docs.select(
            _cell_key(targets).alias("cell"),
            F.coalesce(token_count, F.lit(0)).alias("tokens"),
        )
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"), F.lit(float(token_share)).alias("weight"))
        .withColumn("rate", F.col("weight")),
        total="coalesce(sum(tokens), 0)",
    )
    token_budget = token_share * metrics["total"]
    target_marginals = [
        _target_tokens(cells, axis, target, token_budget)
        for axis, target in enumerate(targets.values())
    ]

    for _ in range(max_iterations):
        raked = cells.withColumn("earlier", F.col("rate"))
        for axis, target_marginal in enumerate(target_marginals):
            raked = _rake(raked, axis, target_marginal)
        raked, metrics = materialize_with_metrics(
            raked, moved="coalesce(max(abs(rate - earlier)), 0)"
        )
        release(cells)
        cells = raked
        if metrics["moved"] <= tolerance:
            break
    return cells.select("cell", "tokens", "rate")


def draw_sample(
    docs: DataFrame, rates: DataFrame, columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add a sampling ``probability`` and a ``sampled`` flag to each row.

    The random value is a hash of only the seed and doc_id, so it is stable across retries and
    shared by rows with the same id, including null. A combination of ``columns`` without a rate is
    never sampled.
    """
    fitted_col = unique_column_name(docs, "fitted")
    docs_with_rates = docs.join(
        rates.select(F.struct("cell", "rate").alias(fitted_col)),
        _cell_key(columns) == F.col(fitted_col)["cell"],
        "left",
    )
    probability = F.coalesce(F.col(fitted_col)["rate"], F.lit(0.0))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    sample_cols = {"probability": probability, "sampled": uniform < probability}
    return docs_with_rates.withColumns(sample_cols).drop(fitted_col)


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target],
    derived: Mapping[str, Column] | None = None,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows unchanged, counting words as tokens (0 for null or empty text).

    ``derived`` provides expressions for target columns missing from ``docs``, such as a topic.
    """
    columns = {name: (derived or {}).get(name, F.col(name)) for name in targets}
    axes = {f"axis_{index}": name for index, name in enumerate(targets)}
    labeled_docs = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        "text",
        *(columns[name].alias(axis) for axis, name in axes.items()),
    )
    targets_by_axis = {axis: targets[name] for axis, name in axes.items()}
    rates = fit_sampling_rates(labeled_docs, targets_by_axis, word_count(), token_share)
    return (
        draw_sample(labeled_docs, rates, list(axes), seed)
        .where("sampled")
        .select("document.*")
    )


def build_mixture_plan(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row's doc_id, target columns, n_tokens, probability and sampled flag."""
    token_counts = materialize(
        docs.select("doc_id", *targets, word_count().alias("n_tokens"))
    )
    rates = fit_sampling_rates(token_counts, targets, F.col("n_tokens"), token_share)
    return draw_sample(token_counts, rates, list(targets), seed)


def _cell_key(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(column).cast("string") for column in columns))


def _compute_marginals(cells: DataFrame, axis: int) -> DataFrame:
    return cells.groupBy(F.col("cell")[axis].alias("value")).agg(
        F.expr("sum(tokens) AS available"),
        F.expr("sum(tokens * rate) AS expected"),
        F.expr("sum(tokens * rate) FILTER (WHERE weight < 1) AS adjustable"),
        F.expr("min(weight) FILTER (WHERE tokens * rate > 0) AS least_weight"),
    )


def _target_tokens(
    cells: DataFrame, axis: int, target: Target, token_budget: float
) -> Column:
    """Build an expression for the target token count of each row of the marginals."""
    if isinstance(target, Mapping):
        cases = [
            F.when(F.col("value").eqNullSafe(v), float(w)) for v, w in target.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.pow("available", F.lit(target))
    weight = F.when(F.col("available") > 0, weight).otherwise(0.0)
    total_weight = _compute_marginals(cells, axis).agg(F.sum(weight)).first()[0]
    return weight * (token_budget / total_weight if total_weight else 0.0)


def _rake(cells: DataFrame, axis: int, target_marginal: Column) -> DataFrame:
    """Scale the weights toward one dimension's target marginal. Rates are weights capped at 1.

    Capped cells do not respond to scaling, so the remaining cells absorb the whole difference. If
    all cells are capped and exceed the target, the smallest weight is scaled back below 1.
    """
    ratio = F.try_divide(target_marginal, "expected")
    uncapped_factor = 1 + F.try_divide(
        target_marginal - F.col("expected"), "adjustable"
    )
    factor = (
        F.when(F.col("adjustable") > 0, F.greatest(uncapped_factor, ratio / 2))
        .when(ratio < 1, ratio / F.col("least_weight"))
        .otherwise((target_marginal > 0).cast("double"))
    )
    factors = _compute_marginals(cells, axis).select("value", factor.alias("factor"))
    cells_with_factors = cells.join(
        factors, F.col("cell")[axis].eqNullSafe(F.col("value"))
    )
    weight = F.col("weight") * F.col("factor")
    updated_cols = {"weight": weight, "rate": F.least(weight, F.lit(1.0))}
    return cells_with_factors.withColumns(updated_cols).drop("value", "factor")
