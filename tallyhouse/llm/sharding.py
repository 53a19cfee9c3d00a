"""Hash sharding over a fixed number of virtual slots.

Each record hashes to a stable slot, and a small versioned map assigns each slot to a shard.
Rebalancing updates the map, so only the records in reassigned slots change shard.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallyhouse.llm.steps import stored, with_prefix_sum
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.operators.skew import json_literal
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed by text, so identical texts share a shard. The exception is the hot slots in
    ``spread``, which would overload any shard: their records are salted by id across all slots.
    """

    version: int
    shards: int
    owners: list[int]
    spread: list[int]

    def shard(self, text_hash: Column, doc_id: Column) -> Column:
        slot = _virtual_slot(text_hash, doc_id, len(self.owners), self.spread)
        return json_literal(self.owners, "array<int>")[slot]


def _virtual_slot(
    text_hash: Column, doc_id: Column, num_slots: int, hot_slots: list[int]
) -> Column:
    slot = pmod(text_hash, lit(num_slots))
    salted_slot = pmod(xxhash64(text_hash, doc_id.cast("string")), lit(num_slots))
    return when(slot.isin(hot_slots), salted_slot).otherwise(slot).cast("int")


def compute_record_stats(documents: DataFrame) -> DataFrame:
    """Compute ``size``, ``text_crc32`` and ``text_hash`` for each ``(doc_id, text)`` row.

    ``size`` is the text's UTF-8 byte length plus one. Null text has size 1 and checksum 0.
    """
    return stored(
        documents.selectExpr(
            "doc_id",
            "coalesce(octet_length(text), 0) + 1L AS size",
            "coalesce(crc32(text), 0L) AS text_crc32",
            "xxhash64(text) AS text_hash",
        )
    )


def load_slot_map(
    spark: SparkSession, location: str, version: int | None = None
) -> SlotMap | None:
    """Load a version of the slot map, by default the latest, or None if none has been saved."""
    file_names = (
        files.list_names(spark, location)
        if version is None
        else [_version_file_name(version)]
    )
    if not file_names:
        return None
    return SlotMap(**json.loads(files.read_text(spark, f"{location}/{file_names[-1]}")))


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def rebalance(
    record_stats: DataFrame,
    location: str,
    shards: int,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance record bytes across ``shards``, and save a new slot map version if it changed.

    A shard releases slots only when it exceeds the mean load by more than the fraction
    ``tolerance``. ``num_slots`` applies only to the first map at ``location``. With no records,
    the slots are distributed evenly by count.
    """
    spark = record_stats.sparkSession
    current_map = load_slot_map(spark, location) or SlotMap(
        0, 0, [shards] * num_slots, []
    )
    num_slots = len(current_map.owners)
    if not 0 < shards <= num_slots:
        raise ValueError(f"shards must be between 1 and {num_slots}")

    slot_loads = _compute_slot_bytes(record_stats, num_slots, [])
    target_load = sum(slot_loads) / shards
    hot_slots = sorted(
        {
            *current_map.spread,
            *(slot for slot in range(num_slots) if slot_loads[slot] > target_load),
        }
    )
    if hot_slots:
        slot_loads = _compute_slot_bytes(record_stats, num_slots, hot_slots)
    owners = _rebalance_slots(current_map.owners, slot_loads, shards, tolerance)
    if (shards, owners, hot_slots) == (
        current_map.shards,
        current_map.owners,
        current_map.spread,
    ):
        return current_map
    new_map = SlotMap(current_map.version + 1, shards, owners, hot_slots)
    files.write_text_atomically(
        spark,
        f"{location}/{_version_file_name(new_map.version)}",
        json.dumps(asdict(new_map)),
    )
    return new_map


def _compute_slot_bytes(
    record_stats: DataFrame, num_slots: int, hot_slots: list[int]
) -> list[int]:
    """Return the bytes in each slot, plus one so that empty slots are also distributed."""
    slot = _virtual_slot(col("text_hash"), col("doc_id"), num_slots, hot_slots)
    bytes_by_slot = dict(
        record_stats.groupBy(slot.alias("slot")).agg(F.sum("size")).collect()
    )
    return [bytes_by_slot.get(slot, 0) + 1 for slot in range(num_slots)]


def _rebalance_slots(
    current_owners: Sequence[int],
    slot_loads: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign slots from overloaded or removed shards to the least-loaded shards."""
    owners = list(current_owners)
    shard_loads = [0] * shards
    target_load = sum(slot_loads) / shards
    for slot, owner in enumerate(owners):
        if owner < shards:
            shard_loads[owner] += slot_loads[slot]
    overloaded = {
        shard
        for shard in range(shards)
        if shard_loads[shard] > target_load * (1 + tolerance)
    }

    unassigned_slots = []
    for slot in sorted(
        range(len(slot_loads)), key=slot_loads.__getitem__, reverse=True
    ):
        owner = owners[slot]
        if owner >= shards:
            unassigned_slots.append(slot)
        elif (
            owner in overloaded and shard_loads[owner] - slot_loads[slot] >= target_load
        ):
            shard_loads[owner] -= slot_loads[slot]
            unassigned_slots.append(slot)

    load_heap = sorted(zip(shard_loads, range(shards)))
    for slot in unassigned_slots:
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_loads[slot], owners[slot]))
    return owners


def assign_shard_positions(record_stats: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous, zero-based ``position`` within it.

    The order within a shard is pseudorandom but deterministic. Every row gets a unique position,
    including duplicates and rows with a null id.
    """
    sharded = record_stats.withColumn(
        "shard", slot_map.shard(col("text_hash"), col("doc_id"))
    )
    sort_hash = xxhash64("doc_id", "text_hash")
    return with_prefix_sum(sharded, "position", lit(1), ["shard"], sort_hash).drop(
        "text_hash"
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write full documents to a new directory, partitioned by ``shard`` and sorted by position.

    Multiple tasks can write each shard. An existing ``shard`` column is replaced.
    """
    text_hash = xxhash64("text")
    sharded = documents.withColumn("shard", slot_map.shard(text_hash, col("doc_id")))
    ordered = sharded.orderBy("shard", xxhash64("doc_id", text_hash))
    ordered.write.partitionBy("shard").parquet(output_dir)


def document_shards(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign every document to one of eight shards of roughly equal byte size.

    ``slot`` is the document's position in its shard. The slot map is saved at ``location``.
    """
    record_stats = compute_record_stats(read_corpus_table(spark, data_dir, "documents"))
    slot_map = rebalance(
        record_stats, location or new_scratch_path(spark, "slot-map"), shards=8
    )
    return assign_shard_positions(record_stats, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "NULL::int AS grown_shard",
        f"{slot_map.version} AS map_version",
    )
