import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgerlens.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_packing import reference_pieces


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    packed = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    docs_df = queries.read(spark, small_dir, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == docs_df.schema for df in stage_dfs)
    filtered, deduped, masked, mixed = (df.collect() for df in stage_dfs)

    labels = queries.read(spark, small_dir, "labels").collect()
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (row.doc_id in retained_ids) != row.quality for row in labels
    ) <= 0.03 * len(labels)

    groups = brute_force_duplicate_groups(
        [(row.doc_id, row.text) for row in filtered], 5
    )
    assert sorted(row.doc_id for row in deduped) == [
        doc_id for doc_id, *_, is_kept in groups if is_kept
    ]
    assert len(deduped) < len(filtered)

    pii_free = {row for row in deduped if not pii.find_spans(row.text)}
    assert len(masked) == len(deduped) and pii_free < set(masked)
    assert all(
        row.n_chars == len(row.text) and not pii.find_spans(row.text) for row in masked
    )

    assert set(mixed) < set(masked) and 1 < max(Counter(mixed).values()) <= 3
    expected = reference_pieces(
        [(row.doc_id, row.text) for row in mixed], queries.SEQUENCE_TOKENS
    )
    assert Counter(row[:5] for row in packed) == Counter(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_passes_through_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    texts = [*dict.fromkeys(EDGE_CASE_TEXTS), generate_text(random.Random(0), 30_000)]
    rows = [*enumerate(texts, -20), (-20, None), (None, "no id")]
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.columns == docs_df.columns
    assert Counter(result_df.collect()) == Counter(docs_df.collect())
    assert stage(spark, documents(spark, []), small_dir).collect() == []
