import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricedesk.llm.edit_distance import EditDistanceFilter, is_within_edit_distance
from pricedesk.llm.line_dedup import (
    dedup_lines,
    deduplicated_lines,
    drop_repeated_lines,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support.compare import sorted_rows

LINE_STRATEGY = st.text("abé😀", min_size=1, max_size=12)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_duplicate_lines(
    texts: dict[int, str], max_edits: int, chars_per_edit: int
) -> dict[int, list[int]]:
    """Return, per document, the indices of lines that are near-duplicates of any earlier line."""
    # DuckDB computes edit distance over bytes, so map each character to a single byte.
    char_to_byte = {
        ord(char): code for code, char in enumerate(set("".join(texts.values())), 1)
    }
    lines = [
        {"doc": doc_id, "number": line_number, "line": stripped.translate(char_to_byte)}
        for doc_id, text in texts.items()
        for line_number, line in enumerate(text.split("\n"))
        if (stripped := line.strip(" \t\r"))
    ]
    with duckdb.connect() as conn:
        conn.register("lines", pa.Table.from_pylist(lines))
        removed = conn.sql(f"""
            SELECT b.doc, list(DISTINCT b.number ORDER BY b.number)
            FROM lines AS a JOIN lines AS b
              ON abs(length(a.line) - length(b.line)) <= {max_edits}
            WHERE CASE WHEN (a.doc, a.number) >= (b.doc, b.number) THEN false
                       ELSE levenshtein(a.line, b.line) <= least(
                           {max_edits}, greatest(length(a.line), length(b.line)) // {chars_per_edit}) END
            GROUP BY b.doc""").fetchall()
    return dict.fromkeys(texts, []) | dict(removed)


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1000, deadline=None)
@given(LINE_STRATEGY, LINE_STRATEGY, st.integers(0, 5))
def test_banded_distance_and_bounds_agree_with_reference(left, right, limit):
    within_limit = edit_distance(left, right) <= limit
    assert is_within_edit_distance(left, right, limit) == within_limit
    assert (
        EditDistanceFilter([left, right]).allow(np.array([0]), np.array([1]), limit)[0]
        or not within_limit
    )


@pytest.mark.parametrize("few_pairs", [1, 32])
@pytest.mark.parametrize("most_edits", [0, 1, 2, 5, 30, 40])
def test_batched_edit_distance_matches_reference(monkeypatch, most_edits, few_pairs):
    monkeypatch.setattr("pricedesk.llm.edit_distance.FEW_PAIRS", few_pairs)
    rng = random.Random(most_edits)
    originals = [
        "".join(rng.choices("abé😀", k=length)) for length in (1, 3, 8, 20, 45)
    ]
    lines = [add_typos(rng, line, rng.randint(0, 3)) or "a" for line in originals * 8]
    a, b = np.divmod(np.arange(len(lines) ** 2), len(lines))
    limits = np.array([rng.randint(most_edits // 2, most_edits) for _ in a])
    distances = np.array(
        [edit_distance(left, right) for left in lines for right in lines]
    )
    assert (
        EditDistanceFilter(lines).confirm(a, b, limits).tolist()
        == (distances <= limits).tolist()
    )


@pytest.mark.parametrize(
    ("rule", "block_lines"),
    [((1, 8), 2000), ((2, 10), 2000), ((2, 1), 6), ((3, 4), 20)],
)
def test_removed_lines_match_brute_force(spark, as_at_scale, rule, block_lines):
    if block_lines < 10:
        as_at_scale()
    rng = random.Random(rule[0])
    originals = [
        random_text(rng, 30)[:length] for length in [*range(1, 25), *range(1, 130)]
    ]
    originals += ["ab" * 20, "=" * 30]

    def random_line() -> str:
        if rng.random() < 0.25:
            return f"Page {rng.randint(1, 10 ** rng.randint(1, 7))} of the catalogue, all offers"
        return add_typos(rng, rng.choice(originals), rng.randint(0, 4)) + rng.choice(
            ["", " \r"]
        )

    texts = {
        doc_id: "\n".join(random_line() for _ in range(6)) for doc_id in range(150)
    }
    cleaned = dedup_lines(
        make_documents_df(spark, texts.items()), *rule, block_lines
    ).collect()
    assert {
        row.row.doc_id: row.removed for row in cleaned
    } == brute_force_duplicate_lines(texts, *rule)
    for row in cleaned:
        lines = enumerate(row.row.text.split("\n"))
        assert row.text == "\n".join(
            line for line_number, line in lines if line_number not in row.removed
        )


def test_short_lines_use_same_edit_distance_rule(spark):
    lines = [
        "Accept all cookies",
        "Accept all cookies.",
        "Read more",
        "Read more!",
        "Yes.",
        "Yet.",
    ]
    assert dedup_lines(
        make_documents_df(spark, [(1, "\n".join(lines))])
    ).first().removed == [1, 3]


def test_keeps_edge_case_rows_and_drops_emptied_documents(spark):
    footer = "Subscribe to our weekly letter"
    rows = [
        (20, f"first\n\n{footer}\n\nfirst", "web"),
        (21, f" {footer}!\n", "web"),
        (22, f"firsT\n{footer[1:]}", "web"),
        (None, f"{footer}\nlast", "web"),
    ]
    docs = make_documents_df(spark, edge_case_rows() + rows).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(sorted_rows(deduped_df, "doc_id", "text", "n_chars")) == Counter(
        [(20, f"first\n\n{footer}\n", 38), (22, "firsT", 5), (None, "last", 4)]
        + [(doc_id, text, -1) for doc_id, text, _ in edge_case_rows()]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_has_no_duplicate_lines_after_dedup(spark, sample_dir):
    before = {
        line for doc in read_sample_rows(sample_dir) for line in doc["text"].split("\n")
    }
    cleaned = deduplicated_lines(spark, sample_dir).collect()
    after = Counter(line for row in cleaned for line in row.text.split("\n") if line)
    assert max(after.values()) == 1
    for removed in before - set(after):
        assert any(
            other != removed and is_within_edit_distance(removed, other, 2)
            for other in before
        )
