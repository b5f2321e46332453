"""Find and remove passages that duplicate an earlier document, exactly or with small edits.

Shared seeds are joined and chained per document pair, and only the excerpts around chains are
fetched and aligned. A passage shared by many documents costs one alignment per document.

A seed matches only its first occurrence. If older documents contain fragments of a passage, its
anchors are split across them and form no chain. Seeds in tandem repeats may also fail to match.
A second pass therefore looks up every minimum-length window of these ranges in all documents, which
finds exact duplicates. A final pass looks up the remaining spans by seed pair, against all earlier
text variants between the two seeds, which finds near-duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from comeback.llm.alignment import align_chain
from comeback.llm.batches import iter_chunk_slices, make_text_udf
from comeback.llm.chaining import AnchorRun, find_chains
from comeback.llm.rewriting import rewrite_texts
from comeback.llm.seed_pairs import (
    first_holders,
    split_into_passes,
    split_by_key,
    extract_seed_pair_spans,
    find_candidate_sources,
)
from comeback.llm.seeds import (
    find_anchors,
    bucket_count,
    build_repeated_seed_filter,
    build_seed_table,
    build_span_seed_filter,
    find_shared_ranges,
)
from comeback.llm.shuffles import eager_shuffle_cleanup, small_arrow_batches
from comeback.llm.tables import select_texts_with_id
from comeback.llm.tokens import tokenize_texts
from comeback.operators.frames import aggregate, union_all
from comeback.operators.joins import join_lookup_salted, broadcast_if_small
from comeback.sources.workspace import materialize, scratch_scope

_WORD_HASH = np.dtype("<u4")
_WORD_BYTES = _WORD_HASH.itemsize


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for detecting a repeated passage.

    Similarity is one minus the normalized word edit distance. Every k-mer of ``seed_words`` words is
    a seed, because scattered edits leave no longer runs intact.
    """

    least_words: int = 50
    least_similarity: float = 0.8
    seed_words: int = 5


def _build_anchor_runs(anchors: DataFrame, k: int) -> DataFrame:
    """Merge consecutive anchors into word ranges (``start`` to ``end``) with their source ``shift``."""
    with_shift = anchors.selectExpr("*", "source_position - position AS shift")
    rank_expr = (
        "dense_rank() OVER (PARTITION BY doc_id ORDER BY source_id, shift, position)"
    )
    return aggregate(
        with_shift.selectExpr("*", f"position - {rank_expr} AS run"),
        ["doc_id", "source_id", "shift", "run"],
        {"start": "min(position)", "end": f"max(position) + {k}"},
    ).drop("run")


def _chain_runs(runs: DataFrame, k: int, words: int) -> DataFrame:
    """Return ``doc_id``, ``source_id`` and ``runs`` for chains matching at least ``words`` words."""

    def build_chains(run_lists: pa.Array) -> pa.Array:
        sorted_runs = (
            sorted(AnchorRun(*run) for run in pair_runs)
            for pair_runs in run_lists.to_pylist()
        )
        return pa.array(
            [find_chains(pair_runs, k, words) for pair_runs in sorted_runs],
            to_arrow_type(result_type),
        )

    result_type = DataType.fromDDL(
        "array<array<struct<start int, source_start int, length int>>>"
    )
    agg_exprs = {
        "runs": "collect_set(array(start, start + shift, `end` - start))",
        "words": "sum(`end` - start)",
    }
    pairs = aggregate(runs, ["doc_id", "source_id"], agg_exprs).where(
        f"words >= {words}"
    )
    chains = arrow_udf(build_chains, result_type)("runs")
    return pairs.select("doc_id", "source_id", explode(chains).alias("runs"))


def _pack_word_hashes(texts: pa.Array) -> pa.Array:
    """Pack each text's word hashes into a binary value that Spark can slice by word range."""
    packed = []
    for rows in iter_chunk_slices(texts):
        tokens = tokenize_texts(texts[rows])
        hashes = tokens.hashes.astype(_WORD_HASH)
        packed += [
            text_hashes.tobytes()
            for text_hashes in np.split(hashes, np.cumsum(tokens.per_text)[:-1])
        ]
    return pa.array(packed, pa.binary())


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add the excerpt around each chain, and its start offset, for both documents."""

    def load_word_hashes(id_column: str) -> DataFrame:
        doc_ids = materialize(
            chains.selectExpr(f"{id_column} AS doc_id").distinct(), "chained-ids"
        )
        matched_texts = texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi")
        hashed = matched_texts.select(
            "doc_id", arrow_udf(_pack_word_hashes, "binary")("text").alias("words")
        )
        return aggregate(hashed, ["doc_id"], {"words": "min(words)"}).toDF(
            id_column, "words"
        )

    def slice_excerpt(df: DataFrame, prefix: str) -> DataFrame:
        start = f"greatest(runs[0].{prefix}start - {margin}, 0)"
        end = f"element_at(runs, -1).{prefix}start + element_at(runs, -1).length + {margin}"
        excerpt = f"substr(words, {_WORD_BYTES} * {start} + 1, {_WORD_BYTES} * ({end} - {start}))"
        return df.selectExpr(
            "* EXCEPT (words)",
            f"{start} AS {prefix}origin",
            f"{excerpt} AS {prefix}excerpt",
        )

    with_source = join_lookup_salted(
        chains, load_word_hashes("source_id"), ["source_id"], spread_by="doc_id"
    )
    return slice_excerpt(
        slice_excerpt(with_source, "source_").join(
            load_word_hashes("doc_id"), "doc_id"
        ),
        "",
    )


def _align_excerpts(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    def align(
        excerpt: bytes,
        origin: int,
        source_excerpt: bytes,
        source_origin: int,
        runs: list[dict],
    ) -> list[tuple]:
        words = np.frombuffer(excerpt, _WORD_HASH).tolist()
        source_words = np.frombuffer(source_excerpt, _WORD_HASH).tolist()
        relative_runs = (
            (run["start"] - origin, run["source_start"] - source_origin, run["length"])
            for run in runs
        )
        return [
            (
                origin + alignment.start,
                origin + alignment.end,
                source_origin + alignment.source_start,
                source_origin + alignment.source_end,
                alignment.similarity,
            )
            for alignment in align_chain(
                words, source_words, relative_runs, rules.least_similarity
            )
            if alignment.end - alignment.start >= rules.least_words
        ]

    passage_schema = (
        "start int, end int, source_start int, source_end int, similarity double"
    )
    align_udf = make_text_udf(align, f"array<struct<{passage_schema}>>")
    alignments = align_udf(
        "excerpt", "origin", "source_excerpt", "source_origin", "runs"
    )
    return excerpts.select("doc_id", "source_id", inline(alignments))


def _align_chains(
    chains: DataFrame, texts: DataFrame, rules: PassageRules, margin: int
) -> DataFrame:
    with scratch_scope() as scratch:
        excerpts = _with_excerpts(materialize(chains, "chains"), texts, margin)
        return scratch.result(_align_excerpts(excerpts, rules).distinct(), "aligned")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges (``start`` to ``end``) within each document."""
    window_spec = "PARTITION BY doc_id ORDER BY start, `end`"
    prev_max_end = f"max(`end`) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = ranges.selectExpr(
        "doc_id", "start", "`end`", f"start > {prev_max_end} AS is_apart"
    )
    with_group_id = with_gap_flag.selectExpr(
        "*", f"count_if(is_apart) OVER ({window_spec}) AS part"
    )
    bounds = {"start": "min(start)", "end": "max(`end`)"}
    return aggregate(with_group_id, ["doc_id", "part"], bounds).drop("part")


def _find_candidate_ranges(
    shared_ranges: DataFrame, aligned: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find word ranges that may hold an exact duplicate not contained in an aligned passage.

    Every k-mer of an exact duplicate is an anchor or an echo, regardless of its source document.
    """
    candidates = shared_ranges.selectExpr("doc_id", "inline(familiar)")
    return _drop_contained_ranges(
        candidates.where(f"`end` - start >= {rules.least_words}"), aligned
    )


def _drop_contained_ranges(ranges: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop ranges that are fully contained in one of the passages."""
    with_spans = ranges.join(_collect_spans(passages), "doc_id", "left")
    return with_spans.where(f"NOT {_within_any_span_sql('start', '`end`')}").drop(
        "spans"
    )


def _within_any_span_sql(start: str, end: str) -> str:
    return f"coalesce(exists(spans, span -> span[0] <= {start} AND {end} <= span[1]), false)"


def _collect_spans(passages: DataFrame) -> DataFrame:
    return aggregate(
        passages, ["doc_id"], {"spans": "collect_set(array(start, `end`))"}
    )


def _find_exact_repeats(
    texts: DataFrame, candidates: DataFrame, length: int, buckets: int
) -> DataFrame:
    """Find passages whose windows of ``length`` words all occur in one earlier document.

    The windows of the ``candidates`` ranges are looked up in all documents.

    A tandem repeat matches the same source words at many shifts. Of the runs that start within one
    block of ``length`` words, only the first and last are kept, since they cover the rest.
    """
    spans = broadcast_if_small(
        materialize(_collect_spans(candidates), "doubtful"), "64 + 32 * size(spans)"
    )
    seed_filter = build_span_seed_filter(texts.join(spans, "doc_id"), length)
    windows = build_seed_table(
        texts, length, number_echoes=False, wanted=seed_filter, buckets=buckets
    )
    in_span = _within_any_span_sql("position", f"position + {length}")
    runs = _build_anchor_runs(
        find_anchors(windows).join(spans, "doc_id").where(in_span).drop("spans"), length
    )
    over_block = f"OVER (PARTITION BY doc_id, source_id, start DIV {length})"
    is_outer = (
        f"start IN (min(start) {over_block}, max(start) {over_block}) AS is_outer"
    )
    outer_runs = runs.selectExpr("*", is_outer).where("is_outer")
    return outer_runs.selectExpr(
        "* EXCEPT (shift, is_outer)",
        "start + shift AS source_start",
        "`end` + shift AS source_end",
        "1D AS similarity",
    )


def _add_unchained_passages(
    passages: DataFrame,
    texts: DataFrame,
    runs: DataFrame,
    boundaries: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Add near-duplicate passages whose anchors are too few to chain or point to other documents.

    A span with an anchored word outside all passages is aligned with the first document containing
    both of its end seeds, which resolves a group of copies with one alignment each. If it remains
    uncovered, it is compared with the first occurrence of every text variant between those seeds.
    A single anchor is enough for an alignment.
    """
    k = rules.seed_words
    min_similarity = rules.least_similarity
    ranges = (
        boundaries.join(_collect_spans(runs).toDF("doc_id", "anchored"), "doc_id")
        .join(_collect_spans(passages), "doc_id", "left")
        .where(
            f"exists(anchored, run -> NOT {_within_any_span_sql('run[0]', 'run[1]')})"
        )
        .selectExpr("* EXCEPT (spans)", "coalesce(spans, array()) AS covered")
    )
    uncovered = extract_seed_pair_spans(
        texts, materialize(ranges, "ranges"), k, rules.least_words, min_similarity
    )
    uncovered = materialize(uncovered.drop("wording"), "loose-stretches")
    if uncovered.isEmpty():
        return passages
    source_spans = extract_seed_pair_spans(
        texts, boundaries, k, rules.least_words, min_similarity, probes=uncovered
    )
    source_spans = materialize(source_spans, "stretches")

    def find_endpoint_anchors(probes: DataFrame, sources: DataFrame) -> DataFrame:
        candidates = find_candidate_sources(probes, sources, min_similarity)
        endpoints = f"stack(2, start, source_start, `end` - {k}, source_end - {k})"
        anchors = candidates.selectExpr(
            "doc_id", "source_id", f"{endpoints} AS (position, source_position)"
        )
        return materialize(anchors.distinct(), "later-anchors")

    def match_first_occurrences(probes: DataFrame, sources: DataFrame) -> DataFrame:
        return find_endpoint_anchors(probes, first_holders(sources))

    def match_all_variants(probes: DataFrame, sources: DataFrame) -> DataFrame:
        with scratch_scope() as scratch:
            variants = materialize(first_holders(sources, "wording"), "wordings")
            anchors = union_all(
                find_endpoint_anchors(*sides)
                for sides in split_into_passes(probes, variants)
            )
            return scratch.result(anchors, "later-anchors")

    def add_passages(
        existing: DataFrame,
        probes: DataFrame,
        match_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        anchors = union_all(
            match_func(*sides) for sides in split_by_key(probes, source_spans)
        )
        if anchors.isEmpty():
            return existing
        chains = _chain_runs(_build_anchor_runs(anchors, k), k, k)
        aligned = _align_chains(chains, texts, rules, 3 * rules.least_words)
        new_passages = _drop_nested_passages(
            _drop_contained_ranges(aligned, _merge_ranges(existing))
        )
        return materialize(existing.unionByName(new_passages), "passages")

    passages = add_passages(passages, uncovered, match_first_occurrences)
    still_uncovered = materialize(
        _drop_contained_ranges(uncovered, _merge_ranges(passages)), "loose-stretches"
    )
    return add_passages(passages, still_uncovered, match_all_variants)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical ranges, keep the earliest source."""
    order_by = "start, `end` DESC, source_id, source_start, source_end, similarity DESC"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_max_end = f"max(`end`) OVER (PARTITION BY doc_id ORDER BY {order_by} {window_frame}) AS reached"
    return (
        passages.selectExpr("*", prev_max_end)
        .where("`end` > coalesce(reached, 0)")
        .drop("reached")
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find the passages in each document that duplicate text from a document with a smaller id.

    Each row has ``doc_id``, the passage's word range ``start`` to ``end`` (zero-based, end
    exclusive), the matching range in ``source_id``, and their ``similarity``. Words are runs of
    letters and digits, so punctuation, whitespace and ASCII case are ignored. Passages from
    different sources may overlap. Repeats within a single document are not reported.

    Null, empty and short texts yield no passages. Duplicate rows count as one document, and rows
    with a null id are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    k = rules.seed_words
    with eager_shuffle_cleanup(spark), small_arrow_batches(
        spark
    ), scratch_scope() as scratch:
        buckets = bucket_count(texts)
        spacing = max(rules.least_words - k + 1, 1)
        seed_filter = build_repeated_seed_filter(texts, k, buckets)
        seeds = build_seed_table(
            texts, k, wanted=seed_filter, landmark_spacing=spacing, buckets=buckets
        )
        shared_ranges = materialize(find_shared_ranges(seeds, k), "shared-words")
        runs = shared_ranges.selectExpr("doc_id", "inline(runs)")
        aligned = _align_chains(
            _chain_runs(runs, k, 2 * k), texts, rules, rules.least_words
        )

        with scratch_scope() as exact_match_scratch:
            candidates = _find_candidate_ranges(shared_ranges, aligned, rules)
            exact_repeats = _find_exact_repeats(
                texts, candidates, rules.least_words, buckets
            )
            new_passages = _drop_contained_ranges(exact_repeats, aligned)
            passages = exact_match_scratch.result(
                aligned.unionByName(new_passages), "passages"
            )
        agg_exprs = {
            s: f"array_distinct(flatten(collect_list({s})))"
            for s in ("opens", "closes")
        }
        boundaries = materialize(
            aggregate(shared_ranges, ["doc_id"], agg_exprs), "borders"
        )
        passages = _add_unchained_passages(passages, texts, runs, boundaries, rules)
        return scratch.result(passages, "passages")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from ``text`` and add a ``removed_words`` count.

    Each removal extends from its first word up to the next retained word. All rows are returned,
    even if their text becomes empty. Null texts stay null, and ``n_chars`` is updated.
    """

    def remove_spans(
        text: str, spans: list[list[int]] | None
    ) -> tuple[str | None, int]:
        if not spans or not text:
            return None, 0
        encoded = text.encode()
        word_offsets = np.append(tokenize_texts(pa.array([text])).starts, len(encoded))
        segments = []
        offset = 0
        prev_end = 0
        removed_words = 0
        for start, end in sorted(np.minimum(spans, len(word_offsets) - 1).tolist()):
            if end > (start := max(start, prev_end)):
                segments.append(encoded[offset : word_offsets[start]])
                offset = word_offsets[end]
                prev_end = end
                removed_words = removed_words + end - start
        return b"".join([*segments, encoded[offset:]]).decode(), removed_words

    edits = materialize(
        _collect_spans(passages).toDF("doc_id", "edits"), "passage-spans"
    )
    return rewrite_texts(docs, edits, remove_spans, ["removed_words"])
