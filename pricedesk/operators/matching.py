"""One-to-one assignment of scored candidate pairs."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from pricedesk.operators.components import find_linked_groups
from pricedesk.operators.ranking import first_per_group
from pricedesk.operators.totals import split_into_ordered_blocks, with_running_sums
from pricedesk.sources.scratch import materialize, materialize_and_count

# Maximum number of candidates per connected component that a task scans in one pass.
GREEDY_SCAN_LIMIT = 2_000_000

# Switch to sequential scans after this many passes that fail to halve the remaining candidates.
_MAX_SLOW_PASSES = 2

_PAIR_COLUMNS = ["left", "right", "score"]


def greedy_matching(
    candidates: DataFrame, scan_limit: int = GREEDY_SCAN_LIMIT
) -> DataFrame:
    """Match pairs greedily in rank order, skipping those with an already matched endpoint.

    ``candidates`` has distinct ``left`` and ``right`` pairs with a ``score``, ranked by score
    descending, then by both endpoints. A pair that ranks first for both endpoints is always
    accepted, so each pass accepts all mutual best pairs and drops conflicting candidates. That
    soon leaves only chains of dependent pairs. Later passes scan the top ``scan_limit`` remaining
    pairs of each connected component, which avoids needing a pass for every step of a chain.
    """
    remaining, remaining_count = materialize_and_count(
        candidates.select(*_PAIR_COLUMNS)
    )
    accepted, slow_passes = [remaining.limit(0)], 0
    while remaining_count:
        if slow_passes < _MAX_SLOW_PASSES:
            matches = materialize(_find_mutual_best_pairs(remaining))
        else:
            if "root" not in remaining.columns:
                remaining = materialize(find_linked_groups(remaining, "left", "right"))
            matches = materialize(_match_top_ranked(remaining, scan_limit))
        accepted.append(matches)
        unmatched = remaining.join(matches, "left", "left_anti").join(
            matches, "right", "left_anti"
        )
        previous_count = remaining_count
        remaining, remaining_count = materialize_and_count(unmatched)
        slow_passes += 2 * remaining_count > previous_count
    return reduce(DataFrame.unionByName, accepted)


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_per_left = first_per_group(pairs, ["left"], [desc("score"), "right"])
    best_per_right = first_per_group(pairs, ["right"], [desc("score"), "left"])
    return best_per_left.join(best_per_right, ["left", "right"], "left_semi")


def _match_top_ranked(grouped_pairs: DataFrame, scan_limit: int) -> DataFrame:
    """Greedily match each component's top pairs, using an endpoint's best rank as its ID."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_ids: set[int] = set()
        for batch in batches:
            accept_mask = []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("rank", "left_id", "right_id")
            )
            for rank, left_id, right_id in zip(*columns, strict=True):
                if rank == 1:
                    matched_ids.clear()
                accept_mask.append(
                    left_id not in matched_ids and right_id not in matched_ids
                )
                if accept_mask[-1]:
                    matched_ids.update((left_id, right_id))
            yield batch.filter(accept_mask)

    order = [desc("score"), "left", "right"]
    ranked = (
        split_into_ordered_blocks(grouped_pairs, ["root"], order)
        .transform(with_running_sums, ["root"], order, {"rank": lit(1)})
        .where(col("rank") <= scan_limit)
        .repartition("root")
        .withColumn("left_id", F.min("rank").over(Window.partitionBy("root", "left")))
        .withColumn(
            "right_id", -F.min("rank").over(Window.partitionBy("root", "right"))
        )
        .sortWithinPartitions("root", "rank")
    )
    return ranked.mapInArrow(scan_batches, ranked.schema).select(*_PAIR_COLUMNS)
