import random
import re
import string

import pytest

from pricedesk.llm.license_templates import (
    FAMILY_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from pricedesk.llm.licenses import find_licenses, license_report, build_rare_word_index
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    uses_python_udf,
    read_sample_rows,
)

TEMPLATES = FAMILY_TEMPLATES + NOTICE_TEMPLATES
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_LOWER))


def brute_force_matches(text: str | None, templates=TEMPLATES) -> list[tuple[int, str]]:
    """Find matches by checking every template at every token position."""
    tokens, matches = reference_tokenize(text), []

    def matches_at(phrase: list[str], start: int) -> bool:
        return start >= 0 and tokens[start : start + len(phrase)] == phrase

    for template in templates:
        (anchor_offset, anchor_phrase), *other_phrases = template.key_phrases()
        for start in (
            start for start in range(len(tokens)) if matches_at(anchor_phrase, start)
        ):
            if all(
                any(
                    matches_at(phrase, start - anchor_offset + offset + shift)
                    for shift in range(-2, 3)
                )
                for offset, phrase in other_phrases
            ):
                matches.append((start, template.label))
    return sorted(matches)


def test_indexed_search_matches_brute_force(spark):
    rng = random.Random(1)

    def add_noise(notice: str) -> str:
        tokens = [token for token in notice.split() if rng.random() > 0.08]
        tokens.insert(
            rng.randint(0, len(tokens)), random_text(rng, rng.choice([0, 0, 1, 3]))
        )
        return rng.choice([" ", "\n * ", "_"]).join(tokens)

    texts = [
        " ".join(add_noise(rng.choice(TEMPLATES).notice) for _ in range(4))
        for _ in range(150)
    ]
    texts += ["cc cc by by CC-BY", "by cc", "écc by", "cc by", "ALL RİGHTS RESERVED"]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    actual = find_licenses(make_documents_df(spark, rows))
    assert [
        (row.doc_id, row.n_words, [(match.start, match.label) for match in row.matches])
        for row in actual.collect()
    ] == [
        (row[0], len(reference_tokenize(row[1])), brute_force_matches(row[1]))
        for row in rows
    ]
    assert not uses_python_udf(actual)


def test_key_phrases_are_required_and_other_words_increase_score(spark):
    texts = [
        "# Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
    ]
    full, partial, wrong_version = find_licenses(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert [(m.label, m.start, m.score) for m in full.matches] == [
        ("apache-2.0", 3, 1.0)
    ]
    assert [m.label for m in partial.matches] == ["apache-2.0"] and 0 < partial.matches[
        0
    ].score < 0.7
    assert wrong_version.matches == []


def test_templates_are_indexed_by_rarest_words():
    idf = {"the": 0.1, "beer": 5.0, "ware": 4.0, "license": 1.0, "wtfpl": 9.0}
    templates = [
        LicenseTemplate("a", "the [beer-ware license]"),
        LicenseTemplate("b", "[WTFPL]"),
    ]
    assert build_rare_word_index(templates, idf) == {
        "beer": [{"template": 0, "position": 1}],
        "ware": [{"template": 0, "position": 2}],
        "wtfpl": [{"template": 1, "position": 0}] * 2,
    }


def test_template_without_key_phrase_raises():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "some licence or other").key_phrases()


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []


def test_sample_report_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir)}
    report = license_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        matches = brute_force_matches(texts[row.doc_id], FAMILY_TEMPLATES)
        starts = [start for start, _ in matches] or [None]
        assert (row.n_base, row.first_word, row.last_word) == (
            len(matches),
            starts[0],
            starts[-1],
        )
        assert row.base_labels == ",".join(sorted({label for _, label in matches}))
        assert (row.labels == "") == (row.score == 0) and row.score <= 1
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in report
    }
