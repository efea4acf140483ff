"""Shard a corpus using a fixed set of virtual slots.

Each record is assigned to a slot by a stable hash. A small, versioned map assigns slots to shards,
so rebalancing or adding shards updates the map and moves only the affected slots.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from pricedesk.llm.tables import read_documents, text_or_empty
from pricedesk.operators.totals import split_into_ordered_blocks, with_running_sums
from pricedesk.sources import files
from pricedesk.sources.scratch import materialize, get_scratch_dir

NUM_SLOTS = 4096
NUM_SHARDS = 16


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping. Content hashes in ``spread`` are salted with ``doc_id``."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]

    def shard(self, slot: Column) -> Column:
        """Return the shard that ``slot`` is assigned to."""
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version without overwriting, so one of two concurrent updates fails."""
        files.create_text(
            spark, f"{map_dir}/{self.version:010d}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        pattern = "*" if version is None else f"{version:010d}"
        path = files.last_glob_path(spark, f"{map_dir}/{pattern}.json")
        return cls(**json.loads(files.read_text(spark, path))) if path else None


def assign_shards(
    docs: DataFrame,
    map_dir: str,
    shards: int = NUM_SHARDS,
    num_slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row of ``docs`` to one of ``shards`` shards, balanced by size in bytes.

    The latest map in ``map_dir`` is rebalanced until every shard is within ``tolerance`` of the
    mean, as far as slot granularity allows, and saved as the next version if it changed.
    ``num_slots`` applies only to the first version.

    Records are hashed by text to co-locate duplicates, but balance takes priority: if duplicate
    groups cause too much skew, the largest are salted with ``doc_id`` to distribute them over all
    slots, salting roughly as few groups as needed. Rows with the same id and text are always
    co-located, and texts are never split. Load ties are broken by the lowest slot and shard.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``virtual_slot``, ``shard``, zero-based ``position`` within the shard, and
    ``map_version``. Null text is treated as empty, a null id is treated as a regular id, and other
    columns are ignored. A map is created even for empty input.
    """
    spark = docs.sparkSession
    records = materialize(
        docs.select("doc_id", _text_size(), _text_checksum(), _content_hash())
    )
    previous_map = SlotMap.load(spark, map_dir)
    slot_map = _rebalance_slot_map(records, previous_map, shards, num_slots, tolerance)
    if slot_map is not previous_map:
        slot_map.save(spark, map_dir)
    slot = _assign_slot(col("content"), len(slot_map.shard_of_slot), slot_map.spread)
    sharded_df = records.withColumns(
        {"virtual_slot": slot, "shard": slot_map.shard(slot)}
    )
    sort_cols = ["virtual_slot", "content", "doc_id"]
    numbered_df = with_running_sums(
        split_into_ordered_blocks(sharded_df, ["shard"], sort_cols),
        ["shard"],
        sort_cols,
        {"number": lit(1)},
    )
    return numbered_df.select(
        *sharded_df.drop("content").columns,
        (col("number") - 1).alias("position"),
        lit(slot_map.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write full rows as Parquet to the new directory ``output_dir``, partitioned by ``shard``.

    Any existing ``shard`` column in ``docs`` is replaced.
    """
    slot = _assign_slot(_content_hash(), len(slot_map.shard_of_slot), slot_map.spread)
    sharded_df = docs.withColumn("shard", slot_map.shard(slot))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def rebalance_slots(
    slot_loads: Sequence[int],
    shard_of_slot: Sequence[int | None],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return an updated ``shard_of_slot`` that balances shard loads while moving few slots.

    Unassigned slots go to the least loaded shard, largest first. Then, while the imbalance exceeds
    ``tolerance``, the least loaded shard takes the best-fitting slot from a more loaded shard.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    shard_loads = [0] * shards

    def add_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        shard_loads[shard] += slot_loads[slot]

    def get_least_loaded_shard() -> int:
        return min(range(shards), key=shard_loads.__getitem__)

    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if shard is None or shard >= shards:
            unassigned_slots.append(slot)
        else:
            add_slot(slot, shard)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_loads[slot]):
        add_slot(slot, get_least_loaded_shard() if slot_loads[slot] else slot % shards)

    mean = sum(slot_loads) / shards
    while max(max(shard_loads) - mean, mean - min(shard_loads)) > tolerance * mean:
        target_shard = get_least_loaded_shard()
        move = _find_best_move(
            slot_loads, slots_by_shard, shard_loads, target_shard, mean
        )
        if move is None:
            break
        source_shard, slot = move
        slots_by_shard[source_shard].remove(slot)
        shard_loads[source_shard] -= slot_loads[slot]
        add_slot(slot, target_shard)
    assignment = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignment[slot] for slot in range(len(slot_loads))]


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to 16 size-balanced shards; ``slot`` is the position within the shard."""
    map_dir = f"{output_dir or get_scratch_dir(spark)}/slot_maps"
    return assign_shards(read_documents(spark, data_dir), map_dir).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def _text_size() -> Column:
    return (octet_length(text_or_empty()).cast("long") + 1).alias("size")


def _text_checksum() -> Column:
    return crc32(text_or_empty().cast("binary")).alias("text_crc32")


def _content_hash() -> Column:
    return xxhash64(text_or_empty()).alias("content")


def _assign_slot(text_hash: Column, num_slots: int, salted_hashes: list[int]) -> Column:
    slot = pmod(text_hash, num_slots)
    salted_slot = pmod(xxhash64(text_hash, "doc_id"), num_slots)
    return when(text_hash.isin(salted_hashes), salted_slot).otherwise(slot).cast("int")


def _bytes_per_slot(
    records: DataFrame, num_slots: int, salted_hashes: list[int]
) -> list[int]:
    slot_loads = dict(
        records.groupBy(_assign_slot(col("content"), num_slots, salted_hashes))
        .sum("size")
        .collect()
    )
    return [slot_loads.get(slot, 0) for slot in range(num_slots)]


def _rebalance_slot_map(
    records: DataFrame,
    previous_map: SlotMap | None,
    shards: int,
    num_slots: int,
    tolerance: float,
) -> SlotMap:
    """Return a map that balances ``records``, or ``previous_map`` itself if nothing changes."""
    base_map = previous_map or SlotMap(0, 0, [None] * num_slots, [])
    num_slots = len(base_map.shard_of_slot)
    if not 0 < shards <= num_slots:
        raise ValueError(f"there can be 1 to {num_slots} shards, not {shards}")
    attempts = []
    for salted_hashes in _iter_salted_hash_sets(records, base_map.spread, num_slots):
        slot_loads = _bytes_per_slot(records, num_slots, salted_hashes)
        assignment = rebalance_slots(
            slot_loads, base_map.shard_of_slot, shards, tolerance
        )
        attempts.append(
            (
                _compute_imbalance(slot_loads, assignment, shards),
                salted_hashes,
                assignment,
            )
        )
        if attempts[-1][0] <= tolerance:
            break
    # If oversized texts make balancing impossible, avoid salting groups for a negligible gain.
    min_imbalance = min(attempts)[0]
    threshold = tolerance if min_imbalance <= tolerance else min_imbalance + tolerance
    _, salted_hashes, assignment = next(
        attempt for attempt in attempts if attempt[0] <= threshold
    )
    if (shards, assignment, salted_hashes) == (
        base_map.shards,
        base_map.shard_of_slot,
        base_map.spread,
    ):
        return base_map
    return SlotMap(base_map.version + 1, shards, assignment, salted_hashes)


def _iter_salted_hash_sets(
    records: DataFrame, salted_hashes: list[int], num_slots: int
) -> Iterator[list[int]]:
    """Yield ``salted_hashes``, then add the 1, 2, 4, ... largest unsalted duplicate groups.

    Fewer than ``num_slots`` groups can exceed the mean slot load, so at most that many are fetched.
    """
    yield salted_hashes
    duplicate_groups = (
        records.where(~col("content").isin(salted_hashes))
        .groupBy("content")
        .agg(
            F.sum("size").alias("size"),
            (F.min("doc_id") < F.max("doc_id")).alias("divisible"),
        )
        .where("divisible")
        .orderBy(desc("size"), "content")
    )
    candidate_hashes = [row.content for row in duplicate_groups.take(num_slots)]
    count = 0
    while count < len(candidate_hashes):
        count = max(2 * count, 1)
        yield sorted(salted_hashes + candidate_hashes[:count])


def _compute_imbalance(
    slot_loads: Sequence[int], shard_of_slot: Sequence[int], shards: int
) -> float:
    """Return the maximum relative deviation of any shard's load from the mean."""
    shard_loads = np.bincount(shard_of_slot, slot_loads, shards)
    return np.abs(shard_loads - shard_loads.mean()).max() / (shard_loads.mean() or 1)


def _find_best_move(
    slot_loads: Sequence[int],
    slots_by_shard: list[set[int]],
    shard_loads: list[int],
    target_shard: int,
    mean: float,
) -> tuple[int, int] | None:
    """Return the most loaded shard that can offload to ``target_shard``, and its best-fit slot."""
    for source_shard in sorted(
        range(len(slots_by_shard)), key=lambda shard: -shard_loads[shard]
    ):
        ideal_load = min(
            shard_loads[source_shard] - mean, mean - shard_loads[target_shard]
        )
        gap = shard_loads[source_shard] - shard_loads[target_shard]
        candidates = sorted(
            slot for slot in slots_by_shard[source_shard] if 0 < slot_loads[slot] < gap
        )
        if candidates:
            return source_shard, min(
                candidates, key=lambda slot: abs(slot_loads[slot] - ideal_load)
            )
    return None
