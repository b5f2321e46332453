"""Tests for benchmark decontamination. All questions are synthetic."""

import pytest

from comeback.functions.sql import text
from comeback.llm.decontamination import (
    find_benchmark_matches,
    find_contaminated_documents,
    drop_contaminated,
)
from comeback.llm.templating import template_sql, tokenize_sql
from comeback.operators.frames import create_small_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
    generate_words,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} to the market with {1}, where {2} buys {4} baskets of plums for ${5}. "
    "How much does {0} still owe {1} after selling half of the plums?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Jon", "Mara", "3 km", "12", "4.50"
)
NUMERIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, generate_text(2, 60)),
    (3, "name the largest moon here"),
    (4, NUMERIC_QUESTION),
    (None, generate_text(5, 20)),
    (6, "it is"),
    (7, None),
    (8, ""),
]


def wrap_in_filler_text(passage: str) -> str:
    return f"{generate_text(100, 30)}.\n{passage} {generate_text(101, 30)}"


CONTAMINATED_DOCS = {
    1: wrap_in_filler_text(BENCHMARK_QUESTION),
    2: wrap_in_filler_text(
        QUESTION_TEMPLATE.format("Priya", "Olu", "Priya", "seven miles", "1,200", "9")
    ),
    3: wrap_in_filler_text(BENCHMARK_QUESTION).upper(),
    4: wrap_in_filler_text(" ".join(generate_words(2, 60)[20:35])),
    5: "NAME the largest  moon, here!",
    6: wrap_in_filler_text(NUMERIC_QUESTION),
    7: f"{generate_text(7, 150_000)} {generate_text(5, 20)}",
}
CLEAN_DOCS = {
    20: wrap_in_filler_text("it is"),
    21: wrap_in_filler_text(" ".join(generate_words(2, 60)[20:30])),
    22: wrap_in_filler_text("Add 9 8 7 6 5 4 3 2 1 9 8 7 6 5"),
    23: "Ana walks 3 km to the market with Bo, where Cy buys 12 baskets of plums for $4. "
    "How much does Di still owe Ed after selling the rest?",
    24: None,
    25: "",
    None: BENCHMARK_QUESTION,
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    sentence = text(
        "If Émile runs 1,000.5 meters in two Hours for €3, is 5% a METER or a day?"
    )
    (template,) = spark.sql(f"SELECT {template_sql(tokenize_sql(sentence))}").first()
    assert " ".join(template) == (
        "if <name> runs <number> <unit> in <number> <name> for <unit> <number> "
        "is <number> <unit> a meter or a day"
    )


def test_finds_copied_and_reparameterized_questions(spark, benchmark):
    docs = create_documents_df(
        spark,
        [*CONTAMINATED_DOCS.items(), *CLEAN_DOCS.items(), (1, CONTAMINATED_DOCS[1])],
    )
    matches_df = find_benchmark_matches(docs, benchmark)
    assert sorted(row.doc_id for row in matches_df.collect()) == list(CONTAMINATED_DOCS)
    rows = collect_by_id(matches_df)
    assert [rows[n].item_id for n in CONTAMINATED_DOCS] == [1, 1, 1, 2, 3, 4, None]
    assert (rows[1].coverage, rows[1].changed_slots) == (1, 0)
    assert (rows[2].coverage, rows[2].changed_slots, rows[2].consistency) == (1, 9, 1)
    assert (rows[4].first_token, rows[4].last_token, rows[4].coverage) == (30, 44, 0.25)


def test_placeholder_heavy_windows_count_only_next_to_informative_window(spark):
    item = "Ann has $5, Bob has $7 and Cy has $9. How much in all?"
    amounts = "Di has $2, Ed has $4 and Flo has $6."
    texts = {
        1: wrap_in_filler_text(f"{amounts} How much in all?"),
        2: wrap_in_filler_text(amounts),
        3: wrap_in_filler_text(
            f"{amounts} {generate_text(3, 10)} and Flo has $6. How much in all?"
        ),
    }
    benchmark_df = create_small_table(spark, [(1, item)], "item_id long, text string")
    matches_df = find_benchmark_matches(create_documents_df(spark, texts), benchmark_df)
    assert [(row.doc_id, row.matched_tokens) for row in matches_df.collect()] == [
        (1, 17)
    ]


def test_reports_per_document_token_offsets_for_shared_excerpt(spark, benchmark):
    docs = create_documents_df(
        spark,
        {n: f"{generate_text(200 + n, n)} {generate_text(5, 20)}" for n in range(6)},
    )
    matches_df = find_benchmark_matches(docs, benchmark).select(
        "doc_id", "first_token", "last_token"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (n, n, n + 19) for n in range(6)
    ]


def test_counts_every_match_of_instruction_shared_by_all_documents_and_items(spark):
    instruction = (
        "read the text below and pick the one best answer to the question after it"
    )
    items = [(n, f"{instruction} {generate_text(n, 20, 'bb')}") for n in range(1_000)]
    texts = [
        (n, f"{generate_text(n, n % 30)} {instruction} {generate_text(n, 10)}")
        for n in range(5_000)
    ]
    contaminated_df = find_contaminated_documents(
        create_documents_df(spark, [*texts, texts[0], (-1, None)]),
        create_small_table(spark, items, "item_id long, text string"),
    )
    expected = [(n, 1_000, 15_000, 0, 15 / 35) for n in range(5_000)]
    assert sorted(map(tuple, contaminated_df.collect())) == expected


def test_drops_only_contaminated_rows_with_broadcast_disabled(
    spark, benchmark, session_settings
):
    docs = add_passthrough_columns(
        create_documents_df(spark, CONTAMINATED_DOCS | CLEAN_DOCS),
        "key",
        "tokens",
        "item_id",
        "hits",
    )
    with session_settings(NO_BROADCAST_CONF):
        clean_df = drop_contaminated(docs, benchmark)
        assert clean_df.columns == docs.columns
        assert {row.doc_id: row.text for row in clean_df.collect()} == CLEAN_DOCS
