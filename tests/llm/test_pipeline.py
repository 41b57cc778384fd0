"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from aerotally.llm import queries
from aerotally.llm.__main__ import main
from aerotally.llm.tables import read_benchmark, read_documents
from aerotally.workspace import materialize
from tests.llm.corpus import collect_by_id, brute_force_components, shingles_of
from tests.support import rows


def run_pipeline_stages(spark, docs_df, data_dir) -> list:
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output_df.columns == docs_df.columns for output_df in outputs[:-1])
    assert all(
        rows(output_df) <= rows(input_df)
        for input_df, output_df in zip(outputs, outputs[1:-1])
    )
    assert rows(outputs[-1].drop("shard", "slot")) == rows(outputs[-2])
    return outputs[1:]


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    outputs = run_pipeline_stages(spark, read_documents(spark, sample), sample)
    filtered, deduplicated, decontaminated, mixed, _ = (
        collect_by_id(output_df, "text") for output_df in outputs
    )

    kept_by_id = collect_by_id(queries.document_quality(spark, sample), "kept")
    assert set(filtered) == {
        doc_id for doc_id, is_kept in kept_by_id.items() if is_kept
    }
    components = brute_force_components(
        {doc_id: shingles_of(text) for doc_id, text in filtered.items()}
    )
    assert set(deduplicated) == set(components.values()) < set(filtered)
    benchmark_texts = [item.text for item in read_benchmark(spark, sample).collect()]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_texts)
    }
    assert (
        contaminated_ids and set(decontaminated) == set(deduplicated) - contaminated_ids
    )
    assert 0.4 < len(mixed) / len(decontaminated) < 0.6

    assert rows(outputs[-1], "slot", "shard") == Counter(
        divmod(n, 16) for n in range(len(mixed))
    )
    corpus_pipeline.main([sample, f"{tmp_path}/shards"])
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), *outputs[-1].columns) == rows(
        outputs[-1]
    )


def test_cli_runs_single_operator(spark, odd_corpus, tmp_path):
    main(["page_texts", odd_corpus, f"{tmp_path}/texts"])
    assert rows(spark.read.parquet(f"{tmp_path}/texts"), "n_chars") == {
        (0,): 2,
        (3,): 1,
    }


@pytest.mark.parametrize("row_count", [7, 0])
def test_all_stages_handle_edge_case_and_empty_inputs(
    spark, unruly, odd_corpus, row_count
):
    _, deduplicated_df, *_ = run_pipeline_stages(
        spark, unruly.limit(row_count), odd_corpus
    )
    assert set(collect_by_id(deduplicated_df, "text")) == (
        {1, 5, None} if row_count else set()
    )
