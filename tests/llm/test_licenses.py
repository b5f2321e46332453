"""Tests for license template matching. Copyright holders and projects are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm.licenses import scan_licenses
from comeback.llm.token_automaton import TokenAutomaton
from comeback.llm.tokens import split_words
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
)

BSD_NOTICE = """Copyright (c) 2020 Nobody Ltd.
 * Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY NOBODY LTD. AND FRIENDS ``AS IS'' AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_THIRD_CLAUSE = """3. Neither the name of Nobody Ltd. nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""

# Template fragments over single-letter words, mapped to their equivalent regular expressions.
TEMPLATE_FRAGMENT_REGEXES = {
    "a": "a",
    "b": "b",
    "<<a|b c>>": "(a|bc)",
    "<<x:0-2>>": ".{0,2}",
    "<<x:1-1>>": ".",
}
TEMPLATE_FRAGMENT_STRATEGY = st.recursive(
    st.sampled_from(list(TEMPLATE_FRAGMENT_REGEXES.items())),
    lambda inner: st.tuples(inner, inner).map(
        lambda pair: (f"[[{pair[0][0]} {pair[1][0]} ]]", f"({pair[0][1]}{pair[1][1]})?")
    ),
    max_leaves=4,
)


@given(
    st.lists(TEMPLATE_FRAGMENT_STRATEGY, max_size=2),
    st.lists(TEMPLATE_FRAGMENT_STRATEGY, max_size=3),
    st.text("abc", max_size=12),
)
@settings(deadline=None, max_examples=300)
def test_automaton_agrees_with_equivalent_regex(prefix, suffix, text):
    markup, patterns = zip(*prefix, ("c", "c"), *suffix)
    pattern = re.compile("".join(patterns))
    spans = list(TokenAutomaton(" ".join(markup)).places(split_words(" ".join(text))))
    assert bool(spans) == bool(pattern.search(text))
    assert all(pattern.fullmatch(text[first : last + 1]) for first, last in spans)


@pytest.mark.parametrize("markup", ["a [[b", "a ]]", "a <<b", "[[a]] <<x:1-2>>"])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_requires_mandatory_text_and_allows_variation_elsewhere(spark):
    cases = [
        (BSD_NOTICE.format(""), "bsd-2-clause", 1),
        (BSD_NOTICE.format(BSD_THIRD_CLAUSE), "bsd-3-clause", 1),
        (BSD_NOTICE.format("3. Never on a Sunday."), "", 0),
        (BSD_NOTICE.format("").replace("are permitted", "are not permitted"), "", 0),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved",
            "all-rights-reserved,cc-by-nc",
            1,
        ),
        ("RELEASED under the terms of the\nMIT-License", "mit", 1),
        ("Is the MIT license like the Apache License?", "apache,mit", 0.5),
        ("We permit license fees.", "", 0),
        (generate_text(1, 200_000) + " // SPDX-License-Identifier: MPL-2.0", "mpl", 1),
        ("", "", 0),
        (None, "", 0),
    ]
    docs = create_documents_df(spark, enumerate(text for text, *_ in cases))
    rows = collect_by_id(
        scan_licenses(add_passthrough_columns(docs, "found", "score", "m"))
    )
    assert [(rows[n].labels, rows[n].score) for n in sorted(rows)] == [
        c[1:] for c in cases
    ]
    assert [tuple(match) for match in rows[8].matches] == [
        ("mpl", False, 200_000, 200_005)
    ]
    assert (rows[10].n_words, rows[10].found) == (0, "found")


def test_reports_all_match_offsets_for_every_row(spark):
    docs = create_documents_df(spark, [(None, "mit mit license, mit license")] * 2)
    start_offsets = scan_licenses(docs).selectExpr("matches.first_word").collect()
    assert [row[0] for row in start_offsets] == [[1, 3]] * 2
