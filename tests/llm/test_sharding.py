import zlib
from collections import Counter

import pyarrow.parquet as pq

from ledgerlens.llm import queries
from ledgerlens.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_shards_are_balanced_contiguous_and_stratified_by_source(spark, tmp_path):
    sources = ["hot"] * 400 + ["b"] * 163 + [None] * 81 + ["rare"] * 8
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [rows[0]] * 30
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.selectExpr("*", "'old' AS Shard"), 8)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assigned_rows = sharded_df.collect()
    assert Counter(row[:3] for row in assigned_rows) == Counter(rows)
    for shard in range(8):
        shard_rows = [row for row in assigned_rows if row.shard == shard]
        assert len(shard_rows) - len(rows) // 8 in (0, 1)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for source, count in Counter(row[2] for row in rows).items():
            assert abs(sum(row.source == source for row in shard_rows) - count / 8) < 2

    def get_assignments(seed: int) -> set[tuple]:
        resharded_df = assign_shards(
            documents(spark, rows[::-1]).repartition(3), 8, seed
        )
        return set(resharded_df.select("doc_id", "shard", "slot").collect())

    assert (
        get_assignments(0)
        == {(row.doc_id, row.shard, row.slot) for row in assigned_rows}
        != get_assignments(1)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row.shard == 3 for row in assigned_rows)))


def test_assign_shards_with_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_manifest_with_fewer_documents_than_shards(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "é")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.shard_manifest(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 3, zlib.crc32("é".encode())),
    ]
    assert len({row.shard for row in rows}) == 3
    assert {(row.law, row.slot, row.grown_shard) for row in rows} == {("rows", 0, None)}
