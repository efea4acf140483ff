"""Mine word stems that indicate toxicity from labelled examples in any language.

Generating labelling functions from a small labelled set follows Varma and Ré, "Snuba" (2018).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, length

from pricedesk.llm.batches import count_values, rechunk_batches
from pricedesk.llm.shingles import compute_shingle_sets
from pricedesk.llm.tables import materialize_for_join
from pricedesk.llm.toxicity.cues import tokenize_normalized, count_stems, iter_stems
from pricedesk.llm.toxicity.voters import DENSE

_MIN_SUPPORT = 2
_MIN_PRECISION = 0.3

# Clean examples are upweighted to at least this many per toxic example, as in a real corpus.
# In a more balanced sample, ordinary words would look predictive by chance.
_CLEAN_TO_TOXIC_RATIO = 8

# A toxic example is fully covered by _SATURATION_HITS hits, provided they are also dense enough.
# A stem is selected only if its net coverage gain is at least _MIN_GAIN examples.
_SATURATION_HITS = 2
_MIN_GAIN = 1.5

_HITS_SCHEMA = "doc_id long, toxic boolean, stem long, strength double"


def mine_stems(examples: DataFrame) -> list[str]:
    """Return stems that together cover most ``toxic`` examples and few clean ones.

    ``examples`` is a sample of bounded size, with ``doc_id``, ``text`` and a boolean ``toxic``.
    Stems are added while they improve coverage of toxic examples, with no limit on their number.
    """
    examples = examples.join(
        materialize_for_join(_deduplicate_by_minhash(examples)), "doc_id", "left_semi"
    )
    toxic_count, clean_count = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    clean_weight = max(1.0, _CLEAN_TO_TOXIC_RATIO * toxic_count / max(clean_count, 1))
    candidates = _find_candidate_stems(examples, clean_weight)
    hits = (
        examples.mapInArrow(partial(_find_stem_hits, candidates), _HITS_SCHEMA)
        .distinct()
        .toArrow()
    )
    return _greedy_set_cover(candidates, hits, clean_weight)


def _greedy_set_cover(
    candidates: list[str], hits: pa.Table, clean_weight: float
) -> list[str]:
    """Select stems greedily by added coverage of toxic examples, minus a false positive penalty.

    No selected stem is a prefix of another, so no word is counted twice.
    """
    doc_ids, is_toxic, stem_ids, strengths = (column.to_numpy() for column in hits)
    doc_indices = np.unique(doc_ids, return_inverse=True)[1]
    uncovered = np.ones(len(doc_indices))
    eligible = np.ones(len(candidates), bool)
    penalties = clean_weight * strengths**2
    selected: list[str] = []
    while len(stem_ids):
        added_coverage = np.minimum(strengths, uncovered[doc_indices])
        gains = np.bincount(
            stem_ids, np.where(is_toxic, added_coverage, -penalties), len(candidates)
        )
        gains = gains.round(6) * eligible
        best = int(gains.argmax())
        if gains[best] < _MIN_GAIN:
            break
        selected.append(stem := candidates[best])
        eligible &= [
            not (stem.startswith(candidate) or candidate.startswith(stem))
            for candidate in candidates
        ]
        uncovered[doc_indices[stem_ids == best]] -= added_coverage[stem_ids == best]
    return selected


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Return one ``doc_id`` per label and minimum shingle hash.

    Otherwise, any rare word in a heavily duplicated example would look predictive of its label.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            hashes, offsets = compute_shingle_sets(batch["text"])
            has_shingles = np.diff(offsets) > 0
            minhashes = pa.array(hashes[offsets[:-1][has_shingles]].view(np.int64))
            yield batch.select(["doc_id", "toxic"]).filter(has_shingles).append_column(
                "family", minhashes
            )

    return (
        examples.mapInArrow(
            compute_minhashes, "doc_id long, toxic boolean, family long"
        )
        .groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )


def _find_candidate_stems(examples: DataFrame, clean_weight: float) -> list[str]:
    """Return all stems that meet the support and precision thresholds, best first."""
    toxic_count = col("toxic")
    precision = toxic_count / (toxic_count + clean_weight * col("clean") + 1)
    ranked_stems = (
        examples.mapInArrow(
            _count_examples_per_stem, "stem string, toxic long, clean long"
        )
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((toxic_count >= _MIN_SUPPORT) & (precision >= _MIN_PRECISION))
        .orderBy(desc(toxic_count * precision**4), desc(length("stem")), "stem")
    )
    return [row.stem for row in ranked_stems.collect()]


def _count_examples_per_stem(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        words = tokenize_normalized(batch["text"])
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_word_pairs, _ = count_values(words.rows << 32 | words.codes)
        rows = doc_word_pairs >> 32
        codes = doc_word_pairs & 0xFFFFFFFF
        for word_stems in iter_stems(words.distinct):
            stems = word_stems.dictionary_encode("encode")
            doc_stem_pairs, _ = count_values(
                rows << 32 | stems.indices.to_numpy()[codes]
            )
            stem_ids = doc_stem_pairs & 0xFFFFFFFF
            is_toxic = labels[doc_stem_pairs >> 32]
            counts = {
                "toxic": np.bincount(
                    stem_ids[is_toxic], minlength=len(stems.dictionary)
                ),
                "clean": np.bincount(
                    stem_ids[~is_toxic], minlength=len(stems.dictionary)
                ),
            }
            yield pa.record_batch({"stem": stems.dictionary, **counts}).drop_null()


def _find_stem_hits(
    stems: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        words = tokenize_normalized(batch["text"])
        rows, stem_ids, counts = count_stems(words, stems)
        word_counts = np.bincount(words.rows, minlength=len(batch))
        saturation_hits = np.maximum(_SATURATION_HITS, DENSE * word_counts[rows])
        hits = (
            batch.select(["doc_id", "toxic"])
            .take(rows)
            .append_column("stem", pa.array(stem_ids))
        )
        yield hits.append_column(
            "strength", pa.array(np.minimum(counts / saturation_hits, 1))
        )
