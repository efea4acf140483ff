import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricedesk.llm.batches import lengths_to_offsets
from pricedesk.llm.bm25 import Bm25Index, TermStatistics
from pricedesk.llm.packing import (
    get_default_tokenizer_path,
    pack_documents,
    packed_pieces,
    build_padded_sequences,
)
from pricedesk.llm.tokens import TextEncoder
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

EDGE_CASE_TOKENS = [
    "'s",
    "'LL",
    "!!",
    ".",
    " ",
    "\n",
    " ",
    "é",
    "É",
    "İ",
    "Σ",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer.to_str())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=200, deadline=None)
@example(["İ!!", "\u0958.", "É!!"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TOKENS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encode_text(tokenizer, text) for text in texts]
    assert encoder.by_word
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_whitespace_sensitive_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    text = "Two  spaces,\nand Capitals."
    ids, _ = TextEncoder(tokenizer_json).encode(pa.array([text, None]))
    assert ids.tolist() == encode_text(Tokenizer.from_str(tokenizer_json), text)


def test_index_scores_match_bm25_formula():
    rng = random.Random(1)
    docs = [
        rng.choices(range(30), range(1, 31), k=rng.randint(1, 25)) for _ in range(40)
    ]
    doc_freqs = np.array([sum(term in doc for doc in docs) for term in range(30)])
    avg_doc_length = sum(map(len, docs)) / len(docs)

    def term_weight(term: int, doc: list[int]) -> float:
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        count = doc.count(term)
        return (
            idf
            * count
            * 2.2
            / (count + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
        )

    statistics = TermStatistics.from_counts(doc_freqs, len(docs), sum(map(len, docs)))
    terms = np.array(sum(docs, []), np.uint16)
    index = Bm25Index(terms, lengths_to_offsets([len(doc) for doc in docs]), statistics)
    expected = [sum(term_weight(term, doc) for term in set(docs[3])) for doc in docs]
    assert index.scores_like(3) == pytest.approx(expected, rel=1e-5)


def test_packing_round_trips_edge_case_rows(spark, tokenizer):
    rows = edge_case_rows()
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        get_default_tokenizer_path(),
        256,
        shard_tokens=40_000,
    )
    pieces = packed_df.collect()
    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = rebuilt[piece.doc_id, piece.row_id, piece.doc_tokens]
        assert piece.start == len(token_ids)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(len(ids) == doc_tokens for (_, _, doc_tokens), ids in rebuilt.items())
    assert Counter((key[0], *ids) for key, ids in rebuilt.items()) == Counter(
        (doc_id, *encode_text(tokenizer, text), 2) for doc_id, text, _ in rows
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 256
    assert sum(length < 256 for length in lengths) <= math.ceil(sum(lengths) / 40_000)

    for sequence in build_padded_sequences(packed_df, 256, pad_id=9).collect():
        sequence_pieces = sorted(
            (p.offset, p.ids) for p in pieces if p.sequence_id == sequence.sequence_id
        )
        padding = bytes([9, 0, 0, 0]) * (256 - sequence.length)
        assert sequence.ids == b"".join(ids for _, ids in sequence_pieces) + padding


def reference_packing_order(docs: list[list[int]], window: int) -> list[int]:
    """Return the greedy packing order, scoring all remaining documents against the full seed document."""
    doc_freqs = Counter(term for doc in docs for term in set(doc))
    avg_doc_length = sum(map(len, docs)) / len(docs)

    def bm25_score(seed_doc: list[int], doc: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length)
        return sum(
            math.log((len(docs) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            * count
            / (count + length_norm)
            for term, count in Counter(doc[:-1]).items()
            if term in seed_doc
        )

    order, seed_doc, remaining = [0], docs[0], list(range(1, len(docs)))
    while remaining:
        packed_tokens = sum(len(docs[i]) for i in order)
        best = max(remaining, key=lambda i: bm25_score(seed_doc, docs[i]))
        starts_new_window = (packed_tokens + len(docs[best]) - 1) // window > (
            packed_tokens - 1
        ) // window
        if starts_new_window or not bm25_score(seed_doc, docs[best]):
            seed_doc = docs[best]
        order.append(best)
        remaining.remove(best)
    return order


def test_packing_order_matches_greedy_reference_including_ties(spark, tokenizer):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(60)]
    texts += texts[:10] * 2 + ["", ""]
    pieces = pack_documents(
        make_documents_df(spark, enumerate(texts)), get_default_tokenizer_path(), 400
    ).collect()
    starts = sorted((p.sequence_id, p.offset, p.doc_id) for p in pieces if p.start == 0)
    expected = reference_packing_order(
        [[*encode_text(tokenizer, text), 2] for text in texts], 400
    )
    assert [doc_id for _, _, doc_id in starts] == expected


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(2)
    topics = [
        "goal striker referee stadium league penalty coach match",
        "oven flour butter recipe dough sugar bake cream",
        "galaxy orbit planet comet rocket nebula lunar solar",
        "guitar melody chord drum singer piano album tempo",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 4].split(), k=12))) for n in range(200)]
    pieces = pack_documents(
        make_documents_df(spark, rows), get_default_tokenizer_path(), window=64
    ).collect()
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert (
        sum(
            prev.doc_id % 4 != curr.doc_id % 4 for prev, curr in pairwise(sorted_pieces)
        )
        == 3
    )


def test_duplicate_documents_rarely_share_a_sequence(spark):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 4)) for n in range(100)] * 2
    pieces = pack_documents(
        make_documents_df(spark, rows), get_default_tokenizer_path(), window=64
    ).collect()
    copies_per_sequence = Counter((piece.sequence_id, piece.doc_id) for piece in pieces)
    assert sum(count > 1 for count in copies_per_sequence.values()) <= 3


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), get_default_tokenizer_path()
        ).collect()
        == []
    )


def test_sample_corpus_manifest_has_expected_checksums_and_lengths(
    spark, sample_dir, tokenizer
):
    ids = {
        doc["doc_id"]: [*encode_text(tokenizer, doc["text"]), 2]
        for doc in read_sample_rows(sample_dir)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths = sequence_lengths(pieces)
    total_tokens = sum(map(len, ids.values()))
    assert (sum(lengths), len(lengths)) == (
        total_tokens,
        math.ceil(total_tokens / 4096),
    )
