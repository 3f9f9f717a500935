"""Tests for exact and approximate vector search against a brute-force baseline."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import graph_search, neighbour_graph, queries
from ledgerlens.llm.arrays import to_list_array
from ledgerlens.llm.exact_search import (
    Vertical,
    search_tile,
    find_pairs_meeting_threshold,
    top_inner_products,
)
from ledgerlens.operators.skew import MAX_PIECES, PIECE_ROWS, HotKeys
from tests.compare import assert_same_table, get_executed_plan
from tests.llm.corpus import embeddings, run_sql

INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [nan]),
    (-40, [1.0, -inf]),
    (None, [9.0]),
]


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return matches


def test_pruning_keeps_exactly_the_pairs_meeting_threshold():
    vectors = np.random.default_rng(0).normal(size=(500, 40)) * 0.8 ** np.arange(40)
    scores = vectors[:5] @ vectors.T
    thresholds = np.quantile(scores, 0.97, axis=1)
    query_idx, vec_idx, actual = find_pairs_meeting_threshold(
        Vertical.of(vectors[:5]), Vertical.of(vectors), thresholds
    )
    assert np.array_equal(
        [query_idx, vec_idx], np.nonzero(scores >= thresholds[:, None])
    )
    assert np.allclose(actual, scores[query_idx, vec_idx])


def test_integer_scores_are_exact_beyond_double_precision():
    vectors = 2**29 + np.random.default_rng(0).integers(0, 3, size=(60, 9))
    tile = {
        "is_query": np.arange(61) == 60,
        "vec_id": np.arange(61) % 60,
        "floor": [-inf] * 61,
    }
    actual = search_tile(
        pa.table({**tile, "embedding": to_list_array(vectors[tile["vec_id"]])}), 7
    )
    expected = [row[2:] for row in brute_force_knn(vectors, range(1), 7)]
    assert (
        list(zip(actual["vec_id"].to_pylist(), actual["score"].to_pylist())) == expected
    )


def test_exact_search_across_tiles_with_ties_and_edge_cases(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, size=(600, 20)).astype(float)
    vectors[::3], vectors[10], vectors[20, 5:] = vectors[0], 0, 0
    rows = list(enumerate(vectors.tolist()))
    rows[10], rows[20] = (10, []), (20, rows[20][1][:5])
    vectors_df = embeddings(spark, [*rows, rows[30], *INVALID_VECTORS])
    matches_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 6, block_components=1000
    )
    assert sorted(matches_df.collect()) == brute_force_knn(
        vectors, range(0, 600, 10), 6
    )


def test_threshold_from_previous_pass_keeps_ties_and_drops_lower_scores():
    tile = {
        "vec_id": range(6),
        "embedding": [[2], [3], [4], [5], [5], [6]],
        "is_query": [True] + [False] * 5,
        "floor": [10.0] * 6,
    }
    assert search_tile(pa.table(tile), 5)["vec_id"].to_pylist() == [5, 3, 4]


def test_exact_search_with_few_or_no_candidates(spark):
    pair_df = embeddings(spark, [(1, [2]), (2, [-3])], "int")
    empty_df = embeddings(spark, [], "int")
    assert sorted(top_inner_products(pair_df, pair_df, 5).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(pair_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, pair_df, 5).collect() == []


def test_quantised_top_matches_equal_reference_sql(spark, small_dir):
    expected = run_sql(queries.QUANTISED_TOP_MATCHES_SQL, small_dir)
    assert_same_table(queries.quantised_top_matches(spark, small_dir), expected)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    for module in neighbour_graph, graph_search:
        monkeypatch.setattr(module, "BLOCK_NODES", 512)
    spark.conf.set(PIECE_ROWS, 40)
    yield
    spark.conf.unset(PIECE_ROWS)


def test_graph_search_recall_with_duplicates_and_edge_cases(spark, small_blocks):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 16))
    vectors[::3] = vectors[0]
    vectors[1:900:3] = vectors[2] + 0.1 * rng.normal(size=(300, 16))
    vectors[50, 9:] = 0
    rows = list(enumerate(vectors.tolist()))
    rows[50], rows[200] = (50, rows[50][1][:9]), (200, (vectors[200] * 1e300).tolist())
    vectors_df = embeddings(
        spark, [*rows, rows[100], (-50, [0.0, -0.0]), *INVALID_VECTORS]
    )
    graph = neighbour_graph.build_neighbour_graph(vectors_df, degree=12)
    query_df = vectors_df.where("vec_id % 50 = 0 OR vec_id < 0")
    actual = sorted(
        graph_search.nearest_neighbours(graph, query_df, 5, beam=24).collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = brute_force_knn(unit_vectors, range(0, 4000, 50), 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.vec_id for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(cosines, abs=1e-14)


def make_graph(
    spark, vectors: np.ndarray, neighbours: list
) -> neighbour_graph.NeighbourGraph:
    rows = [
        (node // graph_search.BLOCK_NODES, node, vector, neighbours[node])
        for node, vector in enumerate(vectors.tolist())
    ]
    schema = "block long, node long, embedding array<double>, neighbours array<long>"
    nodes_df = spark.createDataFrame(rows, schema).localCheckpoint()
    vectors_df = nodes_df.selectExpr("node AS vec_id", "embedding")
    return neighbour_graph.NeighbourGraph(nodes_df, vectors_df, len(rows))


def test_graph_search_traverses_long_path_to_end(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "ENTRIES", 1)
    angles = np.arange(16) / 10
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = make_graph(
        spark, arc, [[max(node - 1, 0), min(node + 1, 15)] for node in range(16)]
    )
    query_df = embeddings(
        spark, [(query_id, [1.0, 0.0]) for query_id in range(100, 104)]
    )
    matches_df = graph_search.nearest_neighbours(graph, query_df, 1, min_recall=0)
    assert [row.vec_id for row in matches_df.collect()] == [0] * 4


def test_graph_search_widens_to_find_disconnected_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "BLOCK_NODES", 64)
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    graph = make_graph(spark, vectors, [[node] for node in range(200)])
    matches_df = graph_search.nearest_neighbours(
        graph, graph.vectors.where("vec_id < 20"), 3, beam=4
    )
    expected = brute_force_knn(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), range(20), 3
    )
    assert sorted(row[:3] for row in matches_df.collect()) == [
        row[:3] for row in expected
    ]


def test_nn_descent_converges_to_nearest_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 6))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    nodes = (
        neighbour_graph.build_neighbour_graph(vectors_df, degree=8)
        .nodes.orderBy("node")
        .collect()
    )
    unit_vectors = np.array(
        [row.embedding / np.linalg.norm(row.embedding) for row in nodes]
    )
    expected = brute_force_knn(unit_vectors, range(1500), 8)
    assert (
        np.mean(
            [neighbour in nodes[node].neighbours for node, _, neighbour, _ in expected]
        )
        >= 0.93
    )


@pytest.mark.parametrize("lanes", [1, 4])
def test_local_join_input_repeats_mutual_neighbour_only_for_different_salt_or_newer_edge(
    spark, monkeypatch, lanes
):
    rng = np.random.default_rng(0)
    neighbours = [[0, *(1 + rng.permutation(9)[:5]).tolist()] for _ in range(10)]
    new_flags = (rng.random((10, 6)) < 0.5).tolist()
    nodes_df = spark.createDataFrame(
        [
            (node, b"1", neighbours[node], [0.5] * 6, new_flags[node])
            for node in range(10)
        ],
        "node long, code binary, neighbours array<long>, scores array<float>, fresh array<boolean>",
    )
    hashes = dict(nodes_df.selectExpr("node", "xxhash64(node)").collect())
    salt_counts = {hashes[0]: lanes} if lanes > 1 else {}
    monkeypatch.setattr(
        HotKeys, "find", lambda keys, *_, skewed: [HotKeys(tuple(keys), salt_counts)]
    )

    edges = [
        (node, *edge)
        for node in range(10)
        for edge in zip(neighbours[node], new_flags[node])
    ]
    reverse = {
        (dst * MAX_PIECES + (0 if dst else hashes[src] % lanes), src): is_new
        for src, dst, is_new in edges
    }
    forward = {(src * MAX_PIECES, dst): is_new for src, dst, is_new in edges}
    required_forward = [
        (key, is_new)
        for key, is_new in forward.items()
        if is_new > reverse.get(key, -1)
    ]
    join_rows = neighbour_graph._build_local_join_input(nodes_df, 10, 6).collect()
    assert len(join_rows) == len(reverse) + len(required_forward) < 2 * len(edges)
    actual = [((row.venue, row.node), row.fresh) for row in join_rows]
    assert sorted(actual) == sorted([*reverse.items(), *required_forward])


def test_local_join_emits_mutual_matches_once_per_direction():
    codes = [bytes(code) for code in ([127, 0], [127, 10], [0, 127])]
    join_input = {
        "venue": [0] * 3,
        "node": [1, 2, 3],
        "fresh": [True] * 3,
        "floor": [-inf] * 3,
    }
    candidates = neighbour_graph.local_join(
        pa.table({**join_input, "code": codes}), 8, 1
    ).to_pydict()
    assert sorted(zip(candidates["node"], candidates["other"])) == [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 2),
    ]


def test_graph_build_ignores_invalid_rows_and_duplicate_ids(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(40, 4)).tolist()))
    bad_rows = [rows[3], (4, [99.0]), (-50, [0.0, -0.0]), (-60, []), *INVALID_VECTORS]
    expected, actual = (
        sorted(
            neighbour_graph.build_neighbour_graph(
                embeddings(spark, input_rows), 8
            ).nodes.collect()
        )
        for input_rows in (rows, [*rows, *bad_rows])
    )
    assert actual == expected
    assert sorted(row.embedding for row in actual) == sorted(
        vector for _, vector in rows
    )


def size_estimate_bit_length(df) -> int:
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ).bit_length()


def test_size_estimates_do_not_compound_across_nn_descent_iterations(spark):
    vectors = np.random.default_rng(0).normal(size=(100, 6))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    assert (
        size_estimate_bit_length(
            neighbour_graph.build_neighbour_graph(vectors_df, degree=4).nodes
        )
        <= 64
    )


def test_size_estimates_do_not_compound_across_search_hops(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "ENTRIES", 1)
    query_df = embeddings(
        spark, [(query_id, [1.0, 0.0]) for query_id in range(100, 120)]
    )

    def get_size_estimate_bits(path_length: int) -> int:
        angles = np.arange(path_length) / 10 + 0.1
        arc = np.column_stack([np.cos(angles), np.sin(angles)])
        graph = make_graph(
            spark, arc, [[max(node - 1, 0)] for node in range(path_length)]
        )
        matches_df = graph_search.nearest_neighbours(graph, query_df, 1, min_recall=0)
        assert [row.vec_id for row in matches_df.collect()] == [0] * 20
        return size_estimate_bit_length(matches_df)

    assert get_size_estimate_bits(5) == get_size_estimate_bits(2)


def test_vectors_join_on_hash_first_and_ignore_sign_of_zero(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [-0.0, 1.0])]
    graph = neighbour_graph.build_neighbour_graph(
        embeddings(spark, [*rows, rows[0], *INVALID_VECTORS])
    )
    matches_df = graph_search.nearest_neighbours(
        graph, embeddings(spark, [rows[0], *INVALID_VECTORS]), 2
    )
    assert sorted(matches_df.collect()) == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)]
    plan = get_executed_plan(
        graph_search._extract_matches(
            graph, graph_search._init_beams(graph, graph.vectors, 1), 2
        )
    )
    embedding_sorts = [
        line for line in plan.splitlines() if "Sort [" in line and "embedding" in line
    ]
    assert embedding_sorts and all("Sort [hash" in line for line in embedding_sorts)


def test_graph_search_with_few_or_no_candidates(spark):
    pair_df = embeddings(spark, [(1, [2.0, 0.0]), (2, [2.0, 0.0])])
    query_df = embeddings(spark, [(1, [2.0, 0.0]), (7, [0.0, 1.0])])
    matches_df = graph_search.nearest_neighbours(
        neighbour_graph.build_neighbour_graph(pair_df), query_df, 5
    )
    assert sorted(matches_df.collect()) == [
        (1, 1, 2, 1.0),
        (7, 1, 1, 0.0),
        (7, 2, 2, 0.0),
    ]
    empty_graph = neighbour_graph.build_neighbour_graph(embeddings(spark, []))
    assert graph_search.nearest_neighbours(empty_graph, query_df, 5).collect() == []
