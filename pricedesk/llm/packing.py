"""Pack topically related documents into training sequences.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024): each sequence starts with a seed document and is filled with its top unused BM25 neighbours.
"""

import os
from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from pricedesk.llm.batches import (
    from_binary,
    rechunk_batches,
    limit_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_binary,
)
from pricedesk.llm.bm25 import Bm25Index, TermStatistics, compute_term_frequencies
from pricedesk.llm.tables import read_documents, hash_to_uniform
from pricedesk.llm.tokens import TextEncoder
from pricedesk.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

_PASSAGE_SCHEMA = "doc_id long, row_id long, start long, doc_tokens long, length long, topic long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Split the token ids of ``docs`` into pieces and pack them into sequences of ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` ids, ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. Every token is in exactly one piece, and only the last sequence of a
    shard can be partially filled.

    Documents are tokenised once and partitioned into shards of about ``shard_tokens`` tokens by a
    MinHash of their vocabulary, so similar documents tend to share a shard. Each shard has its own
    inverted index, weighted by corpus-wide term statistics. A seed's query consists of all its
    terms, and ties between neighbours are broken by row order. A passage that overflows a sequence
    becomes the seed of the next one.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. Rows
    with a null or duplicate ``doc_id`` are packed too and are distinguished by ``row_id``. Rows
    with the same ``doc_id`` share a sequence only when their shard has no other passages left.
    Other columns are ignored. Long texts are split across sequences and never truncated. Empty
    input produces no pieces.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = max(TextEncoder(tokenizer_json).vocabulary_size, end_id + 1)
    dtype = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    passages = materialize(
        docs.select(
            col("doc_id").cast("long"),
            monotonically_increasing_id().alias("row_id"),
            "text",
        ).mapInArrow(
            partial(_tokenize_passages, tokenizer, window, end_id, dtype),
            _PASSAGE_SCHEMA,
        )
    )
    topic_counts = (
        passages.groupBy("topic")
        .agg(count("*").alias("passages"), F.sum("length").alias("tokens"))
        .toArrow()
        .sort_by("topic")
    )
    term_stats = TermStatistics.from_counts(
        _count_passage_frequencies(passages, dtype, vocabulary_size),
        int(topic_counts["passages"].to_numpy().sum()),
        int(topic_counts["tokens"].to_numpy().sum()),
    )
    term_stats.idf[end_id] = 0

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, dtype, term_stats, window)

    return (
        _assign_shards(passages, topic_counts, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``window`` and the unpadded ``length`` for each ``sequence_id``."""
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
    )


def build_piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each piece's source and target position, token id checksum and ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def get_default_tokenizer_path() -> str:
    """Return the path of ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences by BM25 retrieval and return the manifest."""
    docs = read_documents(spark, data_dir)
    return build_piece_manifest(
        pack_documents(docs, tokenizer_path or get_default_tokenizer_path())
    )


def _tokenize_passages(
    tokenizer: Broadcast,
    window: int,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents into passages of at most ``window`` ids, each with a MinHash ``topic``."""
    # Cache the encoder on the broadcast value so that its word cache is reused across tasks.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    all_ids = np.arange(max(encoder.vocabulary_size, end_id + 1), dtype=np.uint64)
    id_hashes = splitmix64(~all_ids).astype(np.uint32)
    id_hashes[end_id] = np.iinfo(np.uint32).max
    for docs in rechunk_batches(batches):
        ids, token_counts = encoder.encode(docs["text"])
        ids = np.insert(ids.astype(dtype), np.cumsum(token_counts), end_id)
        token_counts = token_counts + np.int64(1)
        passages_per_doc = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(docs)), passages_per_doc)
        starts = concat_ranges(np.zeros_like(token_counts), passages_per_doc) * window
        offsets = lengths_to_offsets(
            np.minimum(token_counts[doc_indices] - starts, window)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "row_id": docs["row_id"].take(doc_indices),
                "start": starts,
                "doc_tokens": token_counts[doc_indices],
                "length": np.diff(offsets),
                "topic": np.minimum.reduceat(id_hashes[ids], offsets[:-1]).astype(
                    np.int64
                ),
                "ids": to_binary(ids, offsets),
            }
        )


def _count_passage_frequencies(
    passages: DataFrame, dtype: str, vocabulary_size: int
) -> np.ndarray:
    """Count the passages that contain each token id in the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for chunk in rechunk_batches(batches, "ids"):
            _, terms, _ = compute_term_frequencies(
                *from_binary(chunk["ids"], dtype), vocabulary_size
            )
            counts += np.bincount(terms, minlength=vocabulary_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}
        )

    totals = (
        passages.select("ids")
        .mapInArrow(count_partition, "term long, passages long")
        .groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    frequencies = np.zeros(vocabulary_size, np.int64)
    frequencies[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    return frequencies


def _assign_shards(
    passages: DataFrame, topic_counts: pa.Table, shard_tokens: int
) -> DataFrame:
    """Range-partition passages by topic into shards with similar token counts.

    Large topics span multiple shards. There is at most one topic per token id in the vocabulary,
    which bounds the size of the broadcast table.
    """
    boundaries = lengths_to_offsets(topic_counts["tokens"].to_numpy())
    boundaries = boundaries * (
        ceil(boundaries[-1] / shard_tokens) / max(boundaries[-1], 1)
    )
    topic_ranges = passages.sparkSession.createDataFrame(
        pa.table(
            {
                "topic": topic_counts["topic"],
                "first": boundaries[:-1],
                "width": np.diff(boundaries),
            }
        )
    )
    shard = floor(col("first") + col("width") * hash_to_uniform("row_id", "start"))
    return passages.join(broadcast(topic_ranges), "topic").select(
        shard.alias("shard"), "doc_id", "row_id", "start", "doc_tokens", "ids"
    )


def _pack_shard(
    shard: pa.Table, dtype: str, term_stats: TermStatistics, window: int
) -> pa.Table:
    shard = shard.sort_by([("row_id", "ascending"), ("start", "ascending")])
    ids, offsets = from_binary(shard["ids"].combine_chunks(), dtype)
    doc_indices = (
        shard["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    index = Bm25Index(ids, offsets, term_stats)
    order = _greedy_order(index, np.diff(offsets), doc_indices, window)
    token_stream = np.concatenate(
        [ids[offsets[i] : offsets[i + 1]] for i in order], dtype="<u4"
    )
    passage_starts = lengths_to_offsets(np.diff(offsets)[order])
    piece_offsets = np.union1d(passage_starts, np.arange(0, len(token_stream), window))
    passage_ranks = (
        np.searchsorted(passage_starts, piece_offsets[:-1], side="right") - 1
    )
    passages = shard.drop_columns("ids").take(order[passage_ranks])
    return pa.table(
        {
            "doc_id": passages["doc_id"],
            "row_id": passages["row_id"],
            "start": passages["start"].to_numpy()
            + piece_offsets[:-1]
            - passage_starts[passage_ranks],
            "length": np.diff(piece_offsets),
            "doc_tokens": passages["doc_tokens"],
            "sequence_id": (passages["shard"].to_numpy() << 32)
            + piece_offsets[:-1] // window,
            "offset": piece_offsets[:-1] % window,
            "ids": to_binary(token_stream, piece_offsets),
        }
    )


def _greedy_order(
    index: Bm25Index, lengths: np.ndarray, doc_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return the passage indices in concatenation order.

    The passage that crosses into a new window is its seed, followed by the seed's top unused
    neighbours until the window is full. If no neighbours remain, the next passage is a new seed.
    """
    order = np.empty(index.size, np.int64)
    used_penalty = np.zeros(index.size)
    doc_in_window = np.zeros(index.size, bool)
    selected, remaining_capacity, is_seed = 0, 0, True
    for rank in range(index.size):
        order[rank], used_penalty[selected] = selected, -np.inf
        remaining_capacity -= lengths[selected]
        if remaining_capacity < 0:
            remaining_capacity, doc_in_window[:], is_seed = (
                remaining_capacity + window,
                False,
                True,
            )
        if is_seed:
            scores = index.scores_like(selected) + used_penalty
        doc_in_window |= doc_indices == doc_indices[selected]
        np.minimum(scores, -1, out=scores, where=doc_in_window)
        scores[selected] = -np.inf
        selected = scores.argmax()
        is_seed = scores[selected] <= 0
    return order
