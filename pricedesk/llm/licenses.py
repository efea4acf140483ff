"""License notice detection using a positional index of each template's rarest words.

Uses only DataFrame operations and shuffles only one count per template word.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricedesk.llm.license_templates import (
    FAMILY_TEMPLATES,
    LICENSE_WORD_PATTERN,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from pricedesk.llm.tables import read_documents, tokenize_words

_INDEX_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, length: int,
    phrases: array<struct<position: int, slack: int, words: array<string>>>,
    shares: array<struct<word: string, share: double>>>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = FAMILY_TEMPLATES + NOTICE_TEMPLATES,
    slack: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all template ``matches`` for each row of ``docs``.

    Each template is indexed by the two words of its first key phrase that are rarest in the
    corpus. For each occurrence of an indexed word, its postings vote for their template's implied
    start offset. Offsets with both votes become candidates and are verified: the first key phrase
    must be at its exact position, and the others within ``slack`` words of theirs. Because key
    phrases are required for a match, the index introduces no false negatives.

    Each match contains the template's ``label``, the ``template`` index, the zero-based word offset
    ``start`` of its first key phrase, and a ``score``: the IDF-weighted fraction of template words
    found nearby. Matching ignores case and punctuation. Null text is treated as empty. Null and
    duplicate ids are passed through, and other columns are ignored. Texts are never truncated, and
    empty input returns no rows.
    """
    # Replace the Kelvin sign first, since lowercasing would turn it into the letter k.
    lowercased = lower(replace("text", lit("\N{KELVIN SIGN}"), lit("�")))
    tokenized = docs.select(
        "doc_id", tokenize_words(lowercased, LICENSE_WORD_PATTERN).alias("words")
    )
    idf = _compute_idf(
        tokenized, {word for template in templates for word in template.words()}
    )
    template_specs = _json_literal(
        [_serialize_template(template, idf, slack) for template in templates],
        _TEMPLATES_SCHEMA,
    )
    words, votes = col("words"), col("votes")

    def has_key_phrases(candidate: Column) -> Column:
        phrases = template_specs[candidate["template"]]["phrases"]
        return forall(
            phrases,
            lambda phrase: _phrase_matches_near(words, candidate["begin"], phrase),
        )

    def build_match(candidate: Column) -> Column:
        template = template_specs[candidate["template"]]
        return struct(
            (candidate["begin"] + template["phrases"][0]["position"])
            .cast("long")
            .alias("start"),
            template["label"].alias("label"),
            candidate["template"].alias("template"),
            _template_coverage(words, candidate["begin"], template, slack).alias(
                "score"
            ),
        )

    candidates = F.filter(votes, lambda vote, i: vote == get(votes, i + 1))
    matches = sort_array(transform(F.filter(candidates, has_key_phrases), build_match))
    return tokenized.withColumn(
        "votes", _sorted_votes(words, build_rare_word_index(templates, idf))
    ).select(
        "doc_id", size(words).cast("long").alias("n_words"), matches.alias("matches")
    )


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict[str, int]]]:
    """Build an inverted index with two postings per template; one-word phrases are posted twice."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        start, phrase = template.key_phrases()[0]
        rarest_first = sorted(
            enumerate(phrase, start), key=lambda entry: -idf[entry[1]]
        )
        for position, word in (rarest_first * 2)[:2]:
            index[word].append({"template": template_id, "position": position})
    return dict(index)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license family mentions, their positions and all detected licenses per document."""
    matches = col("matches")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_TEMPLATES)
    )

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def _compute_idf(split: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute smoothed IDF over the corpus, counting documents with an empty-string sentinel."""
    terms = array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )
    counts = (
        split.select(explode(array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freq = dict(counts.collect())
    num_docs = doc_freq.get("", 0)
    return {
        word: log((num_docs + 2) / (doc_freq.get(word, 0) + 1)) for word in vocabulary
    }


def _serialize_template(
    template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    unique_words = sorted(set(template.words()))
    total_idf = sum(idf[word] for word in unique_words)
    return {
        "label": template.label,
        "length": len(template.words()),
        "phrases": [
            {"position": position, "slack": slack if i else 0, "words": words}
            for i, (position, words) in enumerate(template.key_phrases())
        ],
        "shares": [
            {"word": word, "share": idf[word] / total_idf} for word in unique_words
        ],
    }


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _sorted_votes(words: Column, index: Mapping[str, list]) -> Column:
    postings = _json_literal(index, _INDEX_SCHEMA)

    def get_word_votes(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            begin = position - posting["position"]
            return struct(begin.alias("begin"), posting["template"].alias("template"))

        return when(word.isin(list(index)), transform(postings[word], build_vote))

    return sort_array(flatten(array_compact(transform(words, get_word_votes))))


def _phrase_matches_near(words: Column, begin: Column, phrase: Column) -> Column:
    expected_pos = begin + phrase["position"]
    return exists(
        sequence(expected_pos - phrase["slack"], expected_pos + phrase["slack"]),
        lambda pos: (pos >= 0)
        & (F.slice(words, pos + 1, size(phrase["words"])) == phrase["words"]),
    )


def _template_coverage(
    words: Column, begin: Column, template: Column, slack: int
) -> Column:
    window_start = greatest(begin - slack, lit(0))
    window = F.slice(
        words, window_start + 1, begin + template["length"] + slack - window_start
    )
    matched = F.filter(
        template["shares"], lambda term: array_contains(window, term["word"])
    )
    return F.round(
        aggregate(matched, lit(0.0), lambda acc, term: acc + term["share"]), 6
    )
