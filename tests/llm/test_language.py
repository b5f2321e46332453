"""Tests for language identification with hyperdimensional profiles."""

import numpy as np
import pytest

from comeback.llm.language import (
    bundle_trigrams,
    fit_profiles,
    identify_languages,
    filter_known_languages,
    encode_letters,
    extract_trigrams,
)
from comeback.operators.frames import create_small_table
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
GREEK_TEXT = "ξεσκεπάζω την ψυχοφθόρα βδελυγμία και φεύγω γρήγορα προς το μεγάλο λιμάνι"
EDGE_CASE_DOCS = {
    1: None,
    2: "",
    3: "12 + 34 = 46",
    4: "ka",
    5: GREEK_TEXT,
    6: generate_text(6, 300_000, "bb"),
}


def create_labelled_df(spark, doc_ids):
    langs = list(SYLLABLES)
    rows = [
        (n, generate_text(n, 5 + n % 40, langs[n % 3]), langs[n % 3]) for n in doc_ids
    ]
    return create_small_table(spark, rows, LABELLED_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases_df = create_small_table(
        spark,
        [(None, None, "aa"), (900, GREEK_TEXT, None), (901, "42", "dd")],
        LABELLED_DOCS_SCHEMA,
    )
    return fit_profiles(
        create_labelled_df(spark, range(300)).union(edge_cases_df),
        documents_per_language=40,
    )


def test_profile_equals_sum_of_products_of_rotated_letter_vectors():
    text = generate_text(1, 400, "aa") + "... " + generate_text(1, 400, "cc").upper()
    normalized = f" {text.lower().replace('...', '')} "

    def encode_and_rotate(letter, rotations):
        bits = np.unpackbits(
            encode_letters(np.array([ord(letter)]), 256).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    trigrams = set(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        encode_and_rotate(a, 2) * encode_and_rotate(b, 1) * encode_and_rotate(c, 0)
        for a, b, c in trigrams
    )
    assert len(trigrams) > 255
    np.testing.assert_array_equal(
        bundle_trigrams(extract_trigrams(text), 256), expected
    )


def test_identifies_language_of_unseen_documents(spark, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    rows = identify_languages(
        create_labelled_df(spark, range(1000, 1200)), profiles
    ).collect()
    assert all(row.lang_pred == row.lang and 0.1 < row.score <= 1 for row in rows)


def test_identifies_and_filters_edge_case_texts(spark, profiles):
    docs = add_passthrough_columns(
        create_documents_df(spark, EDGE_CASE_DOCS), "found", "score"
    )
    rows = collect_by_id(identify_languages(docs, profiles))
    assert [rows[n].lang_pred for n in (1, 2, 3, 4, 6)] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
    ]
    assert rows[1].score == 0 and rows[5].score < 0.07 and rows[1].found == "found"
    filtered_df = filter_known_languages(docs.union(docs), profiles)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 4, 6, 6]


def test_empty_profiles_drop_only_texts_without_letters(spark):
    empty_profiles = fit_profiles(create_small_table(spark, [], LABELLED_DOCS_SCHEMA))
    assert set(
        collect_by_id(
            filter_known_languages(
                create_documents_df(spark, EDGE_CASE_DOCS), empty_profiles
            )
        )
    ) == {4, 5, 6}
