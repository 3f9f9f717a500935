import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import mixing, queries
from tests.compare import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql


def test_source_targets_redistribute_excess_until_within_caps():
    sizes = {"a": 10, "b": 150, None: 840, "d": 0}
    weights = {"a": 5, "b": 2, None: 1, "d": 5}
    targets = mixing.source_targets(sizes, weights, 1000, 3)
    assert targets == {"a": 30, "b": 450, None: 520, "d": 0}


@pytest.mark.parametrize("spread", [0, 1.5])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(spread):
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [rng.lognormal(5, spread, 90).round(), np.ones(90)]
    )
    probs = rng.uniform(0.1, 0.9, 90)
    samples = np.array(
        [mixing.run_flight_phase(probs, balancing_vars, rng) for _ in range(300)]
    )
    assert np.allclose(samples @ balancing_vars, probs @ balancing_vars)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= mixing.LANDING_DOCUMENTS
    assert abs(samples.mean(axis=0) - probs).max() < 0.12


def test_mix_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["b", "é", None] * 150
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(2000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3000, None, "wordless"),
        (None, "no id", "b"),
        rows[0],
        (3001, "w " * 5000, "hot"),
    ]
    docs_df = documents(spark, rows)
    weights = mixing.cycle_weights(docs_df, (5, 2, 1))
    assert list(weights.items()) == [
        ("b", 5),
        ("hot", 2),
        ("wordless", 1),
        ("é", 5),
        (None, 2),
    ]

    plan_df = mixing.plan_mix(docs_df, weights, bucket_documents=80)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) - 1
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan_rows
    )
    for source in "hot", "b", "é", None:
        source_rows = [row for row in plan_rows if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )

    shuffled_df = documents(spark, rows[::-1]).repartition(5)
    assert set(
        mixing.plan_mix(shuffled_df, weights, bucket_documents=80).collect()
    ) == set(plan_rows)

    mixed_df = mixing.apply_mix(docs_df, plan_df)
    expected = Counter(
        {row.doc_id: row.copies * (2 if row.doc_id == 0 else 1) for row in plan_rows}
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_plan_mix_excludes_sources_without_a_weight(spark):
    docs_df = documents(
        spark, [(1, "a b", "kept"), (2, "c d", "other"), (3, "e f", None)]
    )
    assert [
        (row.doc_id, row.copies)
        for row in mixing.plan_mix(docs_df, {"kept": 1}).collect()
    ] == [(1, 3)]


def test_plan_mix_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert mixing.plan_mix(docs_df, mixing.cycle_weights(docs_df, (1,))).collect() == []


def test_document_and_source_sizes_match_reference_sql(spark, small_dir):
    sizes_df = queries.source_mix(spark, small_dir).select(
        "doc_id", "size", "source_size"
    )
    assert_same_table(
        sizes_df, run_sql(queries.DOCUMENT_AND_SOURCE_SIZES_SQL, small_dir)
    )
