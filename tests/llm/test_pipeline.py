from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statmirror.llm import inputs, queries
from statmirror.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from statmirror.scratch import materialize
from statmirror.session import changed_settings
from tests.llm import test_line_dedup, test_minhash
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_rows


def run_pipeline_stages(spark, docs, tables):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables), "stage"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_consumes_previous_stage_output(spark, sample_tables):
    tables = sample_tables.replace("sf0.01", "sf0.001")
    *stage_dfs, packed_df = run_pipeline_stages(
        spark, inputs.read(spark, tables, "documents"), tables
    )
    filtered, line_deduped, doc_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    accepted_df = queries.classify_quality(spark, tables).filter("predicted = 1")
    assert_rows(accepted_df.select("doc_id"), [row[:1] for row in filtered])
    assert sorted(line_deduped) == sorted(
        row[:2] for row in test_line_dedup.brute_force(filtered, 3) if row[1]
    )
    assert stage_dfs[1].filter(F.length("text") != F.col("n_chars")).isEmpty()
    kept_ids = {
        doc_id
        for doc_id, *_, is_kept in test_minhash.brute_force(line_deduped)
        if is_kept
    }
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row.doc_id in kept_ids
    )
    assert 200 > len(filtered) > len(line_deduped) > len(doc_deduped)
    assert set(mixed) < set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in mixed]
    )

    # Disable broadcast joins and force key salting to mimic a large corpus; results must match.
    with changed_settings(
        spark, {BROADCAST_BYTES_SETTING: "-1", HOT_KEY_ROWS_SETTING: "3"}
    ):
        assert_rows(corpus_pipeline.run(spark, tables), packed_df.collect())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, sample_tables, name, rows):
    docs = documents(spark, rows, "lang", "source").withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_tables)
    output_ids = {row.doc_id for row in result_df.collect()}
    assert output_ids <= {row[0] for row in rows} and bool(output_ids) == bool(rows)
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
