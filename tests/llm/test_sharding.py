import random
import zlib
from collections import defaultdict

import pytest

from tallyhouse.llm.sharding import (
    document_shards,
    load_slot_map,
    compute_record_stats,
    assign_shard_positions,
    rebalance,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    generate_random_text,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [generate_random_text(rng, rng.randrange(60)) for _ in range(2000)]
    texts += [*texts[:50], generate_random_text(rng, 5000), *["hot " * 50] * 1000]
    return list(enumerate([*EDGE_CASE_TEXTS, *texts]))


def test_shards_are_balanced_and_contiguous_despite_skew(spark, tmp_path, rows):
    rows = [*rows, rows[30], (None, "unnamed")]
    assignments = document_shards(
        spark, write_tables(tmp_path, documents=(TEXTS, rows))
    ).collect()
    texts = dict(rows)
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
        )
        rows_by_shard[row.shard].append(row)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(assignments) == len(rows) and sorted(rows_by_shard) == list(range(8))
    assert all(
        sorted(r.slot for r in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    sizes = [sum(row.size for row in shard) for shard in rows_by_shard.values()]
    assert max(sizes) < 1.02 * min(sizes)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["hot " * 50]


def test_rebalance_versions_slot_map_and_moves_few_records(spark, location, rows):
    records = compute_record_stats(table(spark, TEXTS, rows))
    map_8 = rebalance(records, location, 8)
    assert rebalance(records, location, 8) == map_8
    map_9 = rebalance(records, location, 9)
    map_7 = rebalance(records, location, 7)
    assert [load_slot_map(spark, location, version) for version in (1, 2, None)] == [
        map_8,
        map_9,
        map_7,
    ]
    assignments = (
        assign_shard_positions(records, slot_map) for slot_map in (map_8, map_9)
    )
    before, after = (dict(df["doc_id", "shard"].collect()) for df in assignments)
    moved_ids = [doc_id for doc_id in before if before[doc_id] != after[doc_id]]
    assert {after[doc_id] for doc_id in moved_ids} == {8} and len(moved_ids) < len(
        rows
    ) / 8
    assert all(old == new for old, new in zip(map_9.owners, map_7.owners) if old < 7)


def test_written_shards_match_slot_map(spark, tmp_path, location, rows):
    documents = table(spark, TEXTS, rows[:200])
    records = compute_record_stats(documents)
    slot_map = rebalance(records, location, 3)
    write_shards(documents, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df["doc_id", "text"].collect()) == rows[:200]
    expected_df = assign_shard_positions(records, slot_map)["doc_id", "shard"]
    assert sorted(written_df["doc_id", "shard"].collect()) == sorted(
        expected_df.collect()
    )


def test_slots_are_distributed_evenly_for_empty_input(spark, location):
    records = compute_record_stats(table(spark, TEXTS, []))
    slot_map = rebalance(records, location, 8)
    assert (
        slot_map.owners.count(5) == 512
        and assign_shard_positions(records, slot_map).isEmpty()
    )
