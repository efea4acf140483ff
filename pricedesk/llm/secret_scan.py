"""Detect credentials using known patterns and statistical randomness tests."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pricedesk.llm.batches import (
    rechunk_batches,
    limit_arrow_batches,
    lengths_to_offsets,
)
from pricedesk.llm.ordinary_tokens import score_token_log_odds, fit_bigram_log_odds
from pricedesk.llm.randomness import ENCODINGS, infer_encoding, randomness_p_values
from pricedesk.llm.tables import read_documents
from pricedesk.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A regex rule whose last group (or whole match, if it has none) must reach ``min_chars``."""

    kind: str
    pattern: str
    min_chars: int


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9]{16,}")

# Levels are p-value buckets: level k covers 2^-(k+1) to 2^-k. Most random tokens fall in the lowest
# levels and almost none in the highest, which also includes all smaller p-values.
_SURE_LEVELS, _LEVELS = 4, 14

# Tokens that the randomness tests put at or above this level train the ordinary-token bigram model.
_ORDINARY_LEVEL = 10

_SPAN_TYPE = pa.struct({"start": pa.int64(), "rule": pa.int32(), "end": pa.int64()})
_TESTED_TOKEN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "token": pa.string(),
        "encoding": pa.string(),
        "level": pa.int32(),
    }
)
_SCAN_SCHEMA = """doc_id long,
    known array<struct<start: long, rule: int, end: long>>,
    tested array<struct<start: long, token: string, encoding: string, level: int>>"""


class _Token(NamedTuple):
    row: int
    start: int
    text: str


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for each row.

    Every rule match produces a span. In addition, each token of 16 or more key characters is tested
    for randomness under its inferred encoding, and its p-value is lowered according to how closely
    it resembles clearly non-random tokens of that encoding. The distinct tokens of the corpus are
    stratified by encoding and approximate length. Within each stratum, tokens are reported as
    ``random`` spans down to the p-value at which the estimated false discovery rate would exceed
    ``false_discovery_rate``. A token inside a rule's span is not reported again.

    Offsets are in code points, with exclusive ends; spans are sorted by start and then by rule.
    Null texts are treated as empty. Null and duplicate ids are passed through, and other columns
    are ignored. Texts are never truncated, and empty input produces no rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_documents(chunk, rules) for chunk in rechunk_batches(batches))

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    scanned = materialize(texts.mapInArrow(scan_partition, _SCAN_SCHEMA))
    tokens = scanned.select(inline("tested")).drop("start")
    log_odds = fit_bigram_log_odds(
        tokens.where(col("level") >= _ORDINARY_LEVEL).distinct()
    )
    scanned = scanned.mapInArrow(partial(_calibrate_levels, log_odds), _SCAN_SCHEMA)
    histograms: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_LEVELS + 1))
    distinct_tokens = scanned.select(inline("tested")).drop("start").distinct()
    counts = distinct_tokens.groupBy(
        _stratum(struct("encoding", "token")), "level"
    ).count()
    for stratum, level, count in counts.collect():
        histograms[stratum][level] = count
    accepted_keys = [
        f"{stratum} {level}"
        for stratum, histogram in histograms.items()
        for level in range(count_accepted_levels(histogram, false_discovery_rate))
    ]
    random_spans = transform(
        F.filter(
            "tested",
            lambda t: concat_ws(" ", _stratum(t), t["level"]).isin(accepted_keys),
        ),
        lambda t: struct(
            t["start"],
            lit(len(rules)).alias("rule"),
            (t["start"] + length(t["token"])).alias("end"),
        ),
    )
    kinds = lit([*(rule.kind for rule in rules), RANDOM_KIND])
    spans = transform(
        sort_array(concat("known", random_spans)),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"), span["start"], span["end"]
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def count_accepted_levels(histogram: np.ndarray, false_discovery_rate: float) -> int:
    """Return the number of levels to classify as random, given a stratum's token counts per level.

    As in Storey, "A Direct Approach to False Discovery Rates" (2002), random tokens have uniform
    p-values, so their total can be estimated from the tokens with high p-values. Any count beyond
    their expected share and sampling noise is attributed to ordinary text. Short ordinary tokens
    can also have fairly high p-values, so the estimate is capped by an upper bound derived from
    the levels with the highest p-values.
    """
    cumulative_counts = np.cumsum(histogram[:_LEVELS])
    null_cdf = 1 - 0.5 ** np.arange(1, _LEVELS + 1)
    upper_bounds = (cumulative_counts + 2 * np.sqrt(cumulative_counts) + 2) / null_cdf
    num_random = min(
        (cumulative_counts / null_cdf)[_SURE_LEVELS - 1], upper_bounds.min()
    )
    false_positives = cumulative_counts - num_random * null_cdf
    sampling_noise = np.sqrt(1 + num_random * 0.5**_SURE_LEVELS)
    within_fdr = false_positives <= np.maximum(
        false_discovery_rate * cumulative_counts, sampling_noise
    )
    return int(np.max(np.flatnonzero(within_fdr) + 1, initial=0))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a digest of the rule spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    kinds = [rule.kind for rule in SECRET_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _stratum(scored_token: Column) -> Column:
    """Build a token's stratum key from its encoding and power-of-two length bucket."""
    return concat_ws(
        "/", scored_token["encoding"], length(F.bin(length(scored_token["token"])))
    )


def _calibrate_levels(
    evidence: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Raise each token's level to the one implied by ``score_token_log_odds``, if higher."""
    for docs in batches:
        starts, tokens, encodings, levels = docs["tested"].flatten().flatten()
        bigram_levels = np.minimum(
            score_token_log_odds(evidence, encodings, tokens), _LEVELS
        ).astype(np.int32)
        calibrated_levels = np.maximum(levels.to_numpy(), bigram_levels)
        entries = pa.StructArray.from_arrays(
            [starts, tokens, encodings, calibrated_levels], type=_TESTED_TOKEN_TYPE
        )
        offsets = lengths_to_offsets(docs["tested"].value_lengths().to_numpy())
        scored_tokens = pa.ListArray.from_arrays(offsets, entries)
        yield docs.drop_columns("tested").append_column("tested", scored_tokens)


def _scan_documents(
    docs: pa.RecordBatch, rules: Sequence[SecretRule]
) -> pa.RecordBatch:
    rule_spans: list[list[tuple]] = [[] for _ in range(len(docs))]
    scored_tokens: list[list[tuple]] = [[] for _ in range(len(docs))]
    match_masks: dict[int, bytearray] = {}
    for rule_index, rule in enumerate(rules):
        for row, match in _matches(docs["text"], rule.pattern):
            if len(match[match.re.groups]) >= rule.min_chars:
                rule_spans[row].append((match.start(), rule_index, match.end()))
                if row not in match_masks:
                    match_masks[row] = bytearray(len(match.string))
                match_masks[row][slice(*match.span())] = b"\1" * len(match[0])
    tokens = [
        _Token(row, match.start(), match[0])
        for row, match in _matches(docs["text"], _TOKEN_PATTERN)
    ]
    for (row, start, text), encoding, level in _score_tokens_or_parts(tokens):
        end = start + len(text)
        if row not in match_masks or 0 in match_masks[row][start:end]:
            scored_tokens[row].append((start, text, encoding, level))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "known": pa.array(rule_spans, pa.list_(_SPAN_TYPE)),
            "tested": pa.array(scored_tokens, pa.list_(_TESTED_TOKEN_TYPE)),
        }
    )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` for every match of ``pattern``.

    Arrow's much faster regex engine prefilters the texts; Python's then provides the positions.
    """
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    compiled = re.compile(pattern, re.ASCII)
    for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True):
        yield from ((row, match) for match in compiled.finditer(text))


def _score_tokens_or_parts(tokens: list[_Token]) -> list[tuple[_Token, str, int]]:
    """Score tokens, splitting any that have separators and are not clearly random (e.g. paths)."""
    results = {
        token: (token, encoding, level)
        for token, encoding, level in _score_tokens(tokens)
    }
    parts = []
    for token in tokens:
        if (
            not token.text.isalnum()
            and results.get(token, [_LEVELS])[-1] >= _SURE_LEVELS
        ):
            for part in _TOKEN_PART_PATTERN.finditer(token.text):
                parts.append(_Token(token.row, token.start + part.start(), part[0]))
                results.pop(token, None)
    return [*results.values(), *_score_tokens(parts)]


def _score_tokens(tokens: list[_Token]) -> Iterator[tuple[_Token, str, int]]:
    """Yield ``(token, encoding, level)`` for each token whose encoding can be inferred."""
    tokens_by_encoding = defaultdict(list)
    for token in tokens:
        tokens_by_encoding[infer_encoding(token.text)].append(token)
    tokens_by_encoding.pop(None, None)
    for encoding, group in tokens_by_encoding.items():
        p_values = randomness_p_values(
            [token.text for token in group], ENCODINGS[encoding]
        )
        levels = -np.log2(np.maximum(p_values, 0.5**_LEVELS))
        for token, level in zip(group, levels.astype(int).tolist(), strict=True):
            yield token, encoding, level
