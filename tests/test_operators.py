"""Test reusable operators against brute-force results on random rows with nulls and key skew."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from aerotally.operators import numbering
from aerotally.operators.aggregates import (
    exact_percentiles,
    first_per_group,
    last_per_group,
)
from aerotally.operators.asof import asof_join_forward
from aerotally.operators.overlaps import set_overlaps
from aerotally.operators.sampling import file_row_id, sample_per_group
from aerotally.operators.sessions import merge_intervals
from aerotally.operators.upserts import new_rows, exclude_changed_keys
from tests.support import multiset, frame, get_physical_plan, rows, settings


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(2)
    keys = ["heavy"] * 6 + [None] * 5 + list("abcd")
    random_rows = [
        (rng.choice(keys), rng.choice([None, *range(40)]), rng.choice([None, "x", "y"]))
        for _ in range(900)
    ]
    skewed = random_rows + [("heavy", 7, "x")] * 500
    rng.shuffle(skewed)
    return skewed


def test_find_skewed_groups_returns_groups_above_threshold(spark, skewed_rows):
    df = frame(spark, "k string, t int, v string", skewed_rows)
    skewed_hashes = numbering.find_skewed_groups(df, ["k"], at_least=1)
    assert set(rows(df.where(F.xxhash64("k").isin(skewed_hashes)), "k")) == {
        ("heavy",),
        (None,),
    }
    assert numbering.find_skewed_groups(df, ["k"]) == []


@pytest.mark.parametrize("at_least", [1, 10_000], ids=["sliced", "plain"])
def test_number_rows(spark, skewed_rows, at_least):
    expected = []
    for _, group in groupby(sorted(skewed_rows, key=nulls_first), lambda row: row[0]):
        previous = None
        for row_number, row in enumerate(group, 1):
            expected.append((*row, row_number, previous))
            previous = row[1:]

    df = frame(spark, "k string, t int, v string", skewed_rows).repartition(8)
    skewed_hashes = numbering.find_skewed_groups(df, ["k"], at_least)
    numbered_df = numbering.number_rows(
        df, ["k"], ["t"], previous=["t", "v"], heavy=skewed_hashes
    )
    assert rows(numbered_df) == multiset(*expected)
    if skewed_hashes:
        rows_with_partition_id = rows(numbered_df.select("*", F.spark_partition_id()))
        assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 300


def test_first_and_last_per_group_return_whole_rows(spark):
    df = frame(
        spark,
        "k int, t int, v int",
        [(1, 2, 1), (1, None, 9), (1, 2, 3), (None, 5, None)],
    )
    assert rows(first_per_group(df, ["k"], ["t"])) == multiset(
        (1, None, 9), (None, 5, None)
    )
    last_df = last_per_group(df, ["k"], ["t"], size=F.count("*"))
    assert rows(last_df) == multiset((1, 2, 3, 3), (None, 5, None, 1))


def test_exact_percentiles_are_observed_values(spark):
    values = [("a", v) for v in [*range(1, 101), None]] + [
        ("b", 7),
        ("b", 7),
        ("b", -2),
    ]
    result_df = exact_percentiles(
        frame(spark, "k string, v int", values), ["k"], "v", [1, 50, 99]
    )
    assert rows(result_df) == multiset(("a", 100, 1, 50, 99), ("b", 3, -2, 7, 7))


def test_asof_join_forward(spark):
    rng = random.Random(3)
    events = {
        (rng.choice("ab"), rng.randrange(-100, 100)): rng.randrange(9)
        for _ in range(25)
    }
    left_rows = [
        (key, time) for key in ["a", "b", "c", None] for time in range(-110, 110)
    ] * 2

    def match_next_event(key, time):
        candidates = [
            (t, v) for (k, t), v in events.items() if k == key and time < t <= time + 10
        ]
        return (key, time, min(candidates, default=None))

    right_df = frame(
        spark,
        "k string, t long, v int",
        [(*key_time, v) for key_time, v in events.items()],
    )
    result_df = asof_join_forward(
        frame(spark, "k string, t long", left_rows), right_df, ["k"], "t", within=10
    )
    assert rows(result_df) == multiset(*[match_next_event(*row) for row in left_rows])


def test_merge_intervals(spark):
    rng = random.Random(4)
    starts = [(rng.choice("ab"), rng.randrange(-500, 500)) for _ in range(160)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 0, 3, 45]), 1) for key, start in starts
    ]
    sessions = []
    for key, start, end, _ in sorted(intervals):
        if sessions and sessions[-1][0] == key and start - sessions[-1][2] <= 10:
            _, session_start, session_end, size = sessions.pop()
            sessions.append((key, session_start, max(session_end, end), size + 1))
        else:
            sessions.append((key, start, end, 1))

    df = frame(spark, "k string, first long, last long, size long", intervals)
    assert rows(merge_intervals(df, ["k"], 10, ["size"])) == multiset(*sessions)


def test_set_overlaps(spark):
    rng = random.Random(5)
    sets = {
        owner: set(rng.sample(range(40), rng.randint(1, 15))) for owner in "abcdefgh"
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    members_df = frame(
        spark, "who string, item int", [(o, i) for o in sets for i in sets[o]]
    )
    result_df = set_overlaps(members_df, "who", ["item"])
    assert rows(
        result_df, "owner_a", "owner_b", "shared", "size_a", "size_b"
    ) == multiset(*expected)


def test_exclude_changed_keys_and_new_rows_are_null_safe(spark):
    existing_df = frame(spark, "k int, v int", [(1, 1), (1, 1), (None, 2), (None, 3)])
    incoming_df = frame(spark, "k int, v int", [(None, 2), (2, None), (2, None)])
    assert rows(exclude_changed_keys(existing_df, incoming_df, ["k"])) == multiset(
        (1, 1), (1, 1)
    )
    assert rows(new_rows(incoming_df, existing_df)) == multiset((2, None))


def test_sample_has_exact_size_and_depends_only_on_files_and_seed(spark, tmp_path):
    population = (
        [("large", v % 700) for v in range(1000)]
        + [("small", None)] * 3
        + [("small", 1)]
    )
    frame(spark, "k string, v int", population).write.parquet(str(tmp_path / "rows"))

    def draw_sample(seed):
        return sample_per_group(
            spark.read.parquet(str(tmp_path / "rows")), "k", 50, seed, file_row_id()
        )

    sample = rows(draw_sample(1), "k", "v")
    assert sample <= Counter(population)
    assert rows(draw_sample(1), "k", "population") == {
        ("large", 1000): 50,
        ("small", 4): 4,
    }
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert rows(draw_sample(1), "k", "v") == sample
    assert rows(draw_sample(2), "k", "v") != sample

    _, pre_shuffle_plan = get_physical_plan(draw_sample(1)).split(
        "Exchange hashpartitioning"
    )
    assert "<= 200.0" in pre_shuffle_plan


def test_duplicates_are_sampled_as_separate_rows(spark):
    num_groups = 400
    group_size = 600
    num_duplicates = 200
    sample_size = 30
    df = spark.range(num_groups * group_size).selectExpr(
        "id",
        f"id DIV {group_size} AS k",
        f"greatest(id % {group_size} - {num_duplicates - 1}, 0) AS v",
    )
    sample_df = sample_per_group(df, "k", sample_size, 0, F.col("id"))
    duplicate_counts_df = sample_df.groupBy("k").agg(F.expr("count_if(v = 0) AS n"))
    mean, variance = duplicate_counts_df.agg(F.avg("n"), F.variance("n")).first()
    # Mean and variance should match the hypergeometric distribution within four standard errors.
    fraction = num_duplicates / group_size
    assert mean == pytest.approx(sample_size * fraction, abs=0.5)
    expected_variance = (
        sample_size
        * fraction
        * (1 - fraction)
        * (group_size - sample_size)
        / (group_size - 1)
    )
    assert variance == pytest.approx(expected_variance, rel=0.28)
