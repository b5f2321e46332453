"""Tests for line deduplication and its Bloom filters."""

import pytest

from comeback.llm.line_dedup import drop_repeated_lines
from comeback.llm.repeat_filter import find_duplicate_candidates
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
)

BOILERPLATE_LINE = "Subscribe to our letter for weekly offers"


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "sharded"]
)
def test_bloom_filters_find_all_duplicates_with_few_false_positives(
    spark, session_settings, settings
):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 297000 THEN id - 297000 ELSE id END"
    )
    df = spark.range(0, 300_000, 1, 6).selectExpr(f"{value_expr} AS value")
    with session_settings(settings):
        candidates = (
            find_duplicate_candidates(df, "xxhash64(value)")
            .toArrow()["value"]
            .to_numpy()
        )
    assert (candidates < 3000).sum() == 100_000 + 2 * 2000
    assert (candidates >= 3000).sum() < 0.02 * 196_000


def test_keeps_duplicate_lines_in_only_one_document(spark, session_settings):
    short_line = BOILERPLATE_LINE[:39]
    rare_line = generate_text(1, 12)
    multibyte_line = "é" * 39
    texts = {
        n: f"{short_line}\n{BOILERPLATE_LINE}\n{multibyte_line}\n{generate_text(n, 9)}"
        for n in range(10, 15)
    }
    texts |= {n: f"{rare_line}\n{rare_line}" for n in range(20, 24)}
    texts |= {
        1: None,
        2: "",
        3: f" {BOILERPLATE_LINE.upper()}\t\r",
        4: f"{BOILERPLATE_LINE}\n" * 50_000,
    }
    texts |= {99: f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}"}
    rows = [
        *texts.items(),
        (20, texts[20]),
        (3, texts[3]),
        (None, f"{rare_line}\n{BOILERPLATE_LINE}"),
    ]
    docs = add_passthrough_columns(
        create_documents_df(spark, rows), "edits", "result", "n_lines", "n_chars"
    )
    with session_settings(NO_BROADCAST_CONF):
        result = drop_repeated_lines(docs).collect()

    expected = dict(rows) | {3: "", 4: ""}
    expected |= {
        n: f"{short_line}\n{multibyte_line}\n{generate_text(n, 9)}"
        for n in range(10, 15)
    }
    assert len(result) == len(rows)
    assert {row.doc_id: row.text for row in result} == expected
    counts = {row.doc_id: (row.n_lines, row.n_dropped) for row in result}
    assert [counts[n] for n in (1, 3, 10, 99)] == [(1, 0), (1, 1), (4, 1), (3, 0)]
    assert counts[4] == (50_001, 50_000)
    assert all(
        row.n_chars == len(row.text) and row.edits == "edits"
        for row in result
        if row.text
    )


def test_keeps_line_in_oldest_document_when_newest_first_is_false(spark):
    docs = create_documents_df(spark, dict.fromkeys([7, 3, 5], "same"))
    rows = collect_by_id(
        drop_repeated_lines(docs, least_length=1, least_documents=2, newest_first=False)
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        3: "same",
        5: "",
        7: "",
    }
