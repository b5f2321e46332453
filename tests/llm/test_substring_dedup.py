"""Tests for seeding, chaining and alignment against brute force, and for injected duplicates."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm.alignment import align_chain
from comeback.llm.chaining import GAP_COST, find_best_predecessors, merge_anchors
from comeback.llm.seed_pairs import (
    first_holders,
    salt_skewed_keys,
    split_into_passes,
    extract_seed_pair_spans,
    find_candidate_sources,
)
from comeback.llm.seeds import find_anchors, build_seed_table, extract_seeds
from comeback.llm.substring_dedup import remove_passages, find_repeated_passages
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
    generate_words,
)

PASSAGE = generate_words(1, 80)
OTHER_PASSAGE = generate_words(2, 60)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def between(seed: int, *passages: list[str]) -> str:
    """Build a text with 30 document-specific filler words before each passage and at the end."""
    parts = [
        [*generate_words(1000 * seed + n, 30), *passage]
        for n, passage in enumerate([*passages, []])
    ]
    return " ".join(sum(parts, []))


@given(st.sets(st.tuples(st.integers(0, 300), st.integers(0, 300)), max_size=25))
@settings(deadline=None)
def test_tree_based_chaining_matches_brute_force(anchors):
    runs, expected = merge_anchors(anchors, 5, 8), []
    for run in runs:
        gains = [0]
        for predecessor, score in zip(runs, expected):
            gaps = (
                run.start - predecessor.start,
                run.source_start - predecessor.source_start,
            )
            if min(gaps) > predecessor.length - 5:
                gains.append(score - GAP_COST * (sum(gaps) - 2 * predecessor.length))
        expected.append(run.length + max(gains))
    assert find_best_predecessors(runs, 5)[0] == pytest.approx(expected)


@given(st.lists(st.sampled_from("mmmmmmmmmmsid"), max_size=120))
@settings(deadline=None)
def test_alignments_never_underestimate_edit_distance(edit_ops):
    target = [n if op == "m" else -n - 1 for n, op in enumerate(edit_ops) if op != "d"]
    source = [n for n, op in enumerate(edit_ops) if op != "i"]
    runs = [
        (target.index(word), source.index(word), 1) for word in target[::7] if word >= 0
    ]
    alignments = align_chain(target, source, runs, 0.8)
    for start, end, source_start, source_end, edits in alignments:
        assert (
            edit_distance(target[start:end], source[source_start:source_end]) <= edits
        )
    assert all(alignment.similarity >= 0.8 for alignment in alignments)
    assert all(
        any(alignment.start <= offset < alignment.end for alignment in alignments)
        for offset, *_ in runs
    )


def test_anchors_point_to_first_seed_occurrence(spark):
    texts = {
        n: between(n, PASSAGE[n % 7 :], OTHER_PASSAGE[: n % 50]) for n in range(60)
    }
    seeds, doc_ids, offsets, _ = extract_seeds(pa.array(texts.values()), 5, 8)
    first_occurrences, expected = {}, []
    for seed, doc_id, offset in zip(seeds.tolist(), doc_ids.tolist(), offsets.tolist()):
        if first_occurrences.setdefault(seed, (doc_id, offset))[0] < doc_id:
            expected.append((doc_id, offset, *first_occurrences[seed]))
    anchors_df = find_anchors(build_seed_table(create_documents_df(spark, texts), 5, 8))
    assert sorted(map(tuple, anchors_df.collect())) == expected


def test_seeds_are_packed_and_match_first_occurrence_across_batches(spark, monkeypatch):
    monkeypatch.setattr("comeback.llm.seeds._SEEDS_PER_BATCH", 1)
    seeds_df = build_seed_table(
        create_documents_df(
            spark, dict.fromkeys(range(30), generate_text(5, 20_004))
        ).coalesce(1),
        5,
    )
    assert seeds_df.count() < 30 * 20_000 / 50
    anchor_stats = (
        find_anchors(seeds_df).selectExpr("count(*)", "max(source_id)").first()
    )
    assert tuple(anchor_stats) == (29 * 20_000, 0)


def test_repetitive_text_candidates_are_deduplicated_and_filtered_by_word_counts(
    spark, monkeypatch
):
    monkeypatch.setattr("comeback.llm.seed_pairs._HOLDERS_PER_GROUP", 1)
    # Synthetic texts with the same prefix, suffix and two words, in different proportions.
    ho_counts = {1: 10, 2: 45, 3: 45, 4: 44, 5: 20, 6: 46}
    texts = {
        n: "ha " * 5 + "ho " * count + "ha " * (55 - count)
        for n, count in ho_counts.items()
    }
    docs = create_documents_df(spark, texts).select("doc_id", "text")
    boundaries_df = docs.selectExpr(
        "doc_id", "array(0) AS opens", "array(55) AS closes"
    )
    coverage_exprs = "array(array(0, 60)) AS anchored", "array(array(0, 0)) AS covered"
    spans_df = extract_seed_pair_spans(
        docs, boundaries_df.selectExpr("*", *coverage_exprs), 5, 50, 0.8
    )
    salted_dfs = salt_skewed_keys(
        spans_df.filter("doc_id = 6"), first_holders(spans_df, "wording")
    )
    assert sorted(
        row.source_id for row in find_candidate_sources(*salted_dfs, 0.8).collect()
    ) == [2, 4]


def test_skewed_keys_are_joined_in_bounded_passes_without_losing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("comeback.llm.seed_pairs._HOLDERS_PER_GROUP", 2)
    monkeypatch.setattr("comeback.llm.seed_pairs._LEAST_PROBES_PER_PASS", 1)
    constant_exprs = (
        "0 AS start",
        "60 AS `end`",
        *(f"1L AS sketch{n}" for n in range(8)),
    )
    spans_df = spark.range(300).selectExpr(
        "id % 50 AS key", "id AS doc_id", *constant_exprs
    )
    probe_counts, pairs = [], []
    for probes_df, sources_df in split_into_passes(spans_df, spans_df):
        probe_counts.append(probes_df.count())
        pairs += (
            find_candidate_sources(probes_df, sources_df, 0.8)
            .select("doc_id", "source_id")
            .collect()
        )
    assert sum(probe_counts) == 900 and max(probe_counts) < 450
    assert sorted(pairs) == [
        (n, source_id) for n in range(300) for source_id in range(n % 50, n, 50)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    edited = [
        *PASSAGE[:15],
        "x",
        *PASSAGE[16:35],
        *PASSAGE[36:55],
        "y",
        "z",
        *PASSAGE[55:],
    ]
    texts = {
        1: between(1, PASSAGE, OTHER_PASSAGE),
        2: between(2, PASSAGE),
        3: between(3, edited),
        4: between(4, OTHER_PASSAGE, PASSAGE),
        5: between(5, PASSAGE[:49]),
        6: between(6, [f"{word.upper()}," for word in PASSAGE[:50]]),
        7: between(7, PASSAGE, PASSAGE),
        8: between(8, PASSAGE[60:], PASSAGE[40:60], PASSAGE[20:40], PASSAGE[:20]),
        10: generate_text(10, 100_000),
        11: generate_text(10, 100_000),
        12: "spam " * 20_000,
        13: "spam " * 5_000,
        20: None,
        21: "",
    }
    return create_documents_df(
        spark, [*texts.items(), (2, texts[2]), (1, texts[1]), (None, texts[2])]
    )


@pytest.fixture(scope="module")
def passages(docs):
    return find_repeated_passages(docs)


def test_finds_injected_passages_at_exact_word_offsets(passages):
    matches_df = passages.select(
        "doc_id", "start", "end", "source_id", "source_start", "source_end"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (2, 30, 110, 1, 30, 110),
        (3, 30, 111, 1, 30, 110),
        (4, 30, 90, 1, 140, 200),
        (4, 120, 200, 1, 30, 110),
        (6, 30, 80, 1, 30, 80),
        (7, 30, 110, 1, 30, 110),
        (7, 140, 220, 1, 30, 110),
        (11, 0, 100_000, 10, 0, 100_000),
        (13, 0, 5_000, 12, 0, 5_000),
    ]
    assert collect_by_id(passages)[3].similarity == pytest.approx(1 - 4 / 81)


@pytest.mark.parametrize("piece_length", [6, 45])
def test_finds_duplicate_when_earlier_documents_contain_all_its_fragments(
    spark, piece_length
):
    originals = {n: generate_words(300 + n, 50) for n in range(6)}
    fragments = [
        words[offset : offset + piece_length]
        for words in originals.values()
        for offset in range(0, 46, 2)
    ]
    texts = {
        doc_id: between(doc_id, fragment)
        for doc_id, fragment in enumerate(fragments, start=1)
    }
    texts |= {
        n + base_id: between(n + base_id, originals[n])
        for n in originals
        for base_id in (500, 600)
    }
    matches_df = find_repeated_passages(create_documents_df(spark, texts)).select(
        "doc_id", "source_id", "start", "end"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (600 + n, 500 + n, 30, 80) for n in originals
    ]


def test_finds_short_passages_with_every_sixth_word_changed(spark):
    texts = {}
    for doc_id in range(1, 31):
        original = generate_words(700 + doc_id, 60)
        # The edits are synthetic.
        edited = [
            f"edit{doc_id}" if n % 6 == 5 else word for n, word in enumerate(original)
        ]
        texts |= {
            doc_id: between(doc_id, original),
            100 + doc_id: between(100 + doc_id, edited),
        }
    matches_df = find_repeated_passages(create_documents_df(spark, texts)).select(
        "doc_id", "source_id", "start", "end"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (100 + n, n, 30, 89) for n in range(1, 31)
    ]


def test_finds_duplicate_when_source_concatenates_two_earlier_passages(spark):
    texts, base_ids = {}, range(10, 130, 10)
    for n in base_ids:
        first = generate_words(800 + n, 60)
        second = generate_words(801 + n, 60)
        # Seeds that span the boundary anchor to the earliest document instead of the source.
        doc_passages = [
            first[-4:] + second[:4],
            first,
            second,
            first + second,
            first[20:] + second[:40],
        ]
        texts |= {n + i: between(n + i, words) for i, words in enumerate(doc_passages)}
    matches_df = find_repeated_passages(create_documents_df(spark, texts)).filter(
        "doc_id % 10 = 4"
    )
    matches_df = matches_df.select(
        "doc_id", "source_id", "start", "end", "source_start"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (n + 4, n + 3, 30, 110, 50) for n in base_ids
    ]


def test_finds_near_duplicate_when_earlier_documents_contain_its_fragments_and_boundaries(
    spark,
):
    originals = {n: generate_words(300 + n, 50) for n in range(6)}
    distractors = [
        words[offset : offset + (6, 45)[n % 2]]
        for n, words in originals.items()
        for offset in range(1, 46, 2)
    ]
    distractors += [words[:6] for words in originals.values()]
    # These keep the same prefix and suffix, but each permutes the middle words differently.
    for n, words in enumerate([*originals.values()] * 3):
        distractors.append(
            words[:5] + random.Random(n).sample(words[5:45], 40) + words[45:]
        )
    texts = {
        doc_id: between(doc_id, distractor)
        for doc_id, distractor in enumerate(distractors, start=1)
    }
    for n, words in originals.items():
        texts[500 + n] = between(500 + n, words)
        # The edit is synthetic.
        texts[600 + n] = between(600 + n, [*words[:25], "edit", *words[26:]])
    matches_df = find_repeated_passages(create_documents_df(spark, texts)).select(
        "doc_id", "source_id", "start", "end"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (600 + n, 500 + n, 30, 80) for n in originals
    ]


def test_spans_are_shuffled_in_shards_without_losing_passages(spark, monkeypatch):
    shard_sizes, texts = [], {}

    def first_holders_spy(spans_df, *group_cols):
        if group_cols:
            shard_sizes.append(spans_df.count())
        return first_holders(spans_df, *group_cols)

    monkeypatch.setattr("comeback.llm.seed_pairs._LEAST_STRETCHES_PER_SHARE", 1)
    monkeypatch.setattr("comeback.llm.seed_pairs._MOST_SHARES", 2)
    monkeypatch.setattr("comeback.llm.substring_dedup.first_holders", first_holders_spy)
    for n in range(12):
        words = generate_words(300 + n, 50)
        texts |= {
            50 * n + offset: between(50 * n + offset, words[offset - 1 : offset + 5])
            for offset in range(1, 47, 2)
        }
        texts[700 + n] = between(700 + n, words)
        # The edit is synthetic.
        texts[800 + n] = between(800 + n, [*words[:25], "edit", *words[26:]])
    matches_df = find_repeated_passages(create_documents_df(spark, texts)).select(
        "doc_id", "source_id", "start", "end"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (800 + n, 700 + n, 30, 80) for n in range(12)
    ]
    assert len(shard_sizes) == 2 and min(shard_sizes) > 0


def test_finds_all_documents_with_exact_matches_among_repetitive_and_edited_texts(
    spark,
):
    rng, texts = random.Random(0), {}
    # Synthetic texts that repeat a few words many times.
    for n in range(1, 200):
        word_runs = ([f"w{rng.randrange(25)}"] * rng.randint(10, 60) for _ in range(3))
        texts[n] = between(n, sum(word_runs, []))
    # An original, its edited copy, and a 50-word excerpt of that copy ending in the edit.
    for n in range(200, 230):
        original = generate_words(n, 120)
        edited = [*original[:69], "edit", *original[70:]]
        for i, passage in enumerate([original, edited, edited[20:70]]):
            texts[n + 100 * i] = between(n + 100 * i, passage)

    first_doc_by_ngram, expected = {}, set()
    for doc_id, words in sorted(
        (doc_id, text.split()) for doc_id, text in texts.items()
    ):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                expected.add(doc_id)
    assert len(expected) > 60
    assert expected <= set(
        collect_by_id(find_repeated_passages(create_documents_df(spark, texts)))
    )


def test_repetitive_text_is_fully_removed_when_source_is_shorter(spark):
    # Synthetic texts that repeat a phrase of 1, 3 or 20 words many times.
    phrases = {size: [f"p{size}w{n}" for n in range(size)] for size in (1, 3, 20)}
    texts = {
        size: between(size, phrase * (120 // size)) for size, phrase in phrases.items()
    }
    texts |= {
        50 + size: between(50 + size, phrase * (900 // size))
        for size, phrase in phrases.items()
    }
    docs = create_documents_df(spark, texts)
    passages = find_repeated_passages(docs)
    cleaned_rows = collect_by_id(remove_passages(docs, passages))
    for size in phrases:
        assert cleaned_rows[size].text == texts[size]
        assert cleaned_rows[50 + size].text == between(50 + size, [])

    matches = passages.collect()
    assert len(matches) <= len(phrases) * 2 * 900 // 50
    for row in matches:
        target = texts[row.doc_id].split()
        source = texts[row.source_id].split()
        assert target[row.start : row.end] == source[row.source_start : row.source_end]


def test_passages_are_independent_of_partitioning_and_broadcast_joins(
    docs, passages, session_settings
):
    with session_settings(
        NO_BROADCAST_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        subset_df = add_passthrough_columns(
            docs.filter("doc_id < 10").repartition(5), "seed", "words", "runs"
        )
        matches = find_repeated_passages(subset_df).collect()
    assert sorted(matches) == sorted(passages.filter("doc_id < 10").collect())


def test_removing_passages_preserves_remaining_text(docs, passages):
    original_rows = collect_by_id(docs)
    cleaned_rows = collect_by_id(
        remove_passages(add_passthrough_columns(docs, "edits"), passages)
    )
    assert (
        cleaned_rows[4].text == between(4, [], [])
        and cleaned_rows[4].removed_words == 140
    )
    assert cleaned_rows[11].text == ""
    for unchanged_id in (1, 5, 8, 10, 12, 20, 21, None):
        assert cleaned_rows[unchanged_id].text == original_rows[unchanged_id].text
        assert cleaned_rows[unchanged_id].removed_words == 0
