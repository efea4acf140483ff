import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
import xxhash

from pricedesk.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance_slots,
    shard_assignment,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def bytes_per_shard(rows: list) -> list[int]:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return [totals[shard] for shard in range(len(totals))]


def assert_contiguous_positions(rows: list, position_col: str) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [(n, random_text(rng, rng.randint(1, 60))) for n in range(3000)]


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(sample_dir)
    }
    assignments = shard_assignment(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in assignments) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    totals = bytes_per_shard(assignments)
    assert len(totals) == 16 and max(totals) < 1.01 * min(totals)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(assignments, "slot")


def test_adding_shard_updates_slot_map_with_minimal_data_movement(
    spark, rows, tmp_path
):
    docs = make_documents_df(spark, rows)
    map_dir = str(tmp_path)
    initial, rerun, scaled_out = (
        sorted(assign_shards(docs, map_dir, n).collect()) for n in (4, 4, 5)
    )
    assert rerun == initial and {row.map_version for row in scaled_out} == {2}
    moved = [
        new
        for old, new in zip(initial, scaled_out, strict=True)
        if old.shard != new.shard
    ]
    assert {row.shard for row in moved} == {4}
    assert max(bytes_per_shard(scaled_out)) < 1.03 * min(bytes_per_shard(scaled_out))
    assert (
        SlotMap.load(spark, map_dir, 1).shards,
        SlotMap.load(spark, map_dir).shards,
    ) == (4, 5)
    with pytest.raises(FileExistsError):
        SlotMap.load(spark, map_dir).save(spark, map_dir)


def test_oversized_duplicate_group_is_split_and_written_as_assigned(
    spark, rows, tmp_path
):
    docs = make_documents_df(
        spark, rows + [(n, "the same text " * 30) for n in range(3000, 5000)]
    )
    assignments = assign_shards(docs, f"{tmp_path}/maps").collect()
    assert max(bytes_per_shard(assignments)) < 1.02 * min(bytes_per_shard(assignments))
    write_shards(docs, SlotMap.load(spark, f"{tmp_path}/maps"), f"{tmp_path}/shards")
    written = (
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard").collect()
    )
    assert sorted(map(tuple, written)) == sorted(
        (row.doc_id, row.shard) for row in assignments
    )


@pytest.mark.parametrize(("groups", "split"), [(15, 15), (16, 0), (17, 1)])
def test_equal_sized_groups_are_split_only_when_needed_for_balance(
    spark, tmp_path, groups, split
):
    docs = make_documents_df(
        spark, [(n, f"text {n % groups:02}") for n in range(400 * groups)]
    )
    assignments = assign_shards(docs, str(tmp_path)).collect()
    totals = bytes_per_shard(assignments)
    assert len(totals) == 16 and max(totals) < 1.02 * min(totals)
    shards_per_group = Counter(
        group for group, _ in {(row.doc_id % groups, row.shard) for row in assignments}
    )
    assert sum(count > 1 for count in shards_per_group.values()) == split


def test_assignments_match_greedy_largest_first_reference_including_ties(
    spark, rows, tmp_path
):
    slot_by_doc = {
        doc_id: xxhash.xxh64_intdigest(text.encode(), 42) % 4096
        for doc_id, text in rows
    }
    loads = Counter()
    totals = [0] * 16
    shard_by_slot = {}
    for doc_id, text in rows:
        loads[slot_by_doc[doc_id]] += len(text.encode()) + 1
    assert len(set(loads.values())) < len(loads)
    for slot in sorted(loads, key=lambda slot: (-loads[slot], slot)):
        shard_by_slot[slot] = totals.index(min(totals))
        totals[shard_by_slot[slot]] += loads[slot]
    assignments = assign_shards(make_documents_df(spark, rows), str(tmp_path)).collect()
    expected = {
        doc_id: (slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc.items()
    }
    assert {
        row.doc_id: (row.virtual_slot, row.shard) for row in assignments
    } == expected


@pytest.mark.parametrize("seed", range(5))
def test_max_shard_load_is_near_optimal(seed):
    loads = random.Random(seed).choices(range(1, 50), k=8)

    def max_shard_load(shard_by_slot) -> int:
        pairs = list(zip(loads, shard_by_slot, strict=True))
        return max(
            sum(load for load, assigned_shard in pairs if assigned_shard == shard)
            for shard in range(3)
        )

    optimal_load = min(map(max_shard_load, product(range(3), repeat=8)))
    assert (
        max_shard_load(rebalance_slots(loads, [None] * 8, 3, 0))
        <= optimal_load * 11 / 9
    )


@pytest.mark.parametrize("odd", [edge_case_rows(), []])
def test_assigns_every_edge_case_row_to_a_shard(spark, odd, tmp_path):
    assignments = assign_shards(
        make_documents_df(spark, odd), str(tmp_path), shards=3
    ).collect()
    assert Counter((row.doc_id, row.size) for row in assignments) == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, _ in odd
    )
    assert_contiguous_positions(assignments, "position")


def test_removing_shard_moves_only_its_slots():
    loads = random.Random(2).choices(range(100), k=500)
    before = rebalance_slots(loads, [None] * 500, 6, 0.01)
    after = rebalance_slots(loads, before, 5, 0.01)
    assert {old for old, new in zip(before, after, strict=True) if old != new} == {5}
