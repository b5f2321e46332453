"""Detect license mentions and license text in documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from comeback.llm.batches import make_text_udf
from comeback.llm.license_templates import MENTIONS, TEMPLATES
from comeback.llm.token_automaton import TokenAutomaton
from comeback.llm.tokens import split_words
from comeback.operators.frames import unique_column_name

_MATCH_SCHEMA = (
    "struct<label: string, is_mention: boolean, first_word: long, last_word: long>"
)


def join_distinct_labels(matches_col: str) -> str:
    """Return SQL for the sorted, comma-separated distinct labels in an array of matches."""
    return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Sequence[tuple[str, str]] = MENTIONS,
) -> DataFrame:
    """Match each document's full ``text`` against license templates, without a shuffle.

    ``templates`` and ``mentions`` are (label, pattern) pairs in ``token_automaton`` syntax. Adds
    the following columns:

    - ``n_words``: the word count;
    - ``matches``: the matched spans, each with ``label``, ``is_mention``, and zero-based
      ``first_word`` and ``last_word`` offsets;
    - ``labels``: the distinct matched labels, sorted and comma-separated;
    - ``score``: 1 if all of a template's required text matches, 0.5 if a license is only
      mentioned by name, otherwise 0.

    Null or empty text has no words, no matches and empty ``labels``. Rows are processed
    independently.
    """
    automata = [(label, True, TokenAutomaton(pattern)) for label, pattern in mentions]
    automata += [
        (label, False, TokenAutomaton(pattern)) for label, pattern in templates
    ]
    vocabulary = set().union(*(automaton.mandatory_words for *_, automaton in automata))

    def scan(text: str) -> tuple[int, list[tuple[str, bool, int, int]]]:
        words = split_words(text)
        present_words = vocabulary.intersection(words)
        return len(words), [
            (label, is_mention, first, last)
            for label, is_mention, automaton in automata
            if automaton.mandatory_words <= present_words
            for first, last in automaton.places(words)
        ]

    temp_col = unique_column_name("found", docs)
    scan_udf = make_text_udf(
        scan, f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>"
    )
    score = (
        "coalesce(array_max(transform(matches, m -> IF(m.is_mention, 0.5D, 1D))), 0D)"
    )
    return (
        docs.withColumn(temp_col, scan_udf("text"))
        .withColumns({name: col(temp_col)[name] for name in ("n_words", "matches")})
        .withColumns(
            {"labels": expr(join_distinct_labels("matches")), "score": expr(score)}
        )
        .drop(temp_col)
    )
