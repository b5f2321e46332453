"""Detect benchmark items in documents, even when numbers, names or units have been changed.

Both sides are normalized to templates, whose sliding windows are hashed and joined. Windows that
match at the same offset form one occurrence of an item. An occurrence is valid if it is long enough
and fills the item's placeholders consistently: if the item names the same person twice, the
document must too. Only built-in Spark functions are used.

A document's excerpt is the set of windows it shares with any item. Excerpts are deduplicated before
matching, so a phrase shared by many documents and many items does not cause a join explosion.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from comeback.functions.sql import array, double
from comeback.llm.tables import select_texts_with_id
from comeback.llm.templating import is_placeholder, template_sql, tokenize_sql
from comeback.operators.frames import aggregate, with_columns, select_columns
from comeback.operators.joins import join_lookup_salted, broadcast_if_small
from comeback.sources.workspace import materialize, scratch_scope

_SUMMARY_AGGREGATES = {
    "n_matches": "count(*)",
    "matched_tokens": "sum(matched_tokens)",
    "changed_slots": "sum(changed_slots)",
    "coverage": "max(coverage)",
}


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for a valid occurrence of a benchmark item.

    An occurrence must match ``enough_tokens`` of the item's tokens, or the fraction
    ``enough_share`` of them. Items shorter than ``window`` must match in full, and those shorter
    than ``shortest_item`` are skipped as too common. ``least_consistency`` is the minimum fraction
    of an item's repeated placeholder values that the document must also repeat.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    shortest_item: int = 4
    least_consistency: float = 0.75


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Explode into one row per window of ``width`` entries, with its ``start`` and hash ``key``."""
    starts = "IF(size(template) >= width, sequence(0, size(template) - width), NULL)"
    entries = (
        f"IF(width > {n}, template[start + {n}], NULL)" for n in range(max_width)
    )
    exploded = templates.selectExpr("*", f"explode({starts}) AS start")
    return exploded.selectExpr("*", f"xxhash64({', '.join(entries)}) AS key")


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return every item window with its template ``entries`` and the underlying ``item_values``."""
    items = (
        benchmark.selectExpr("item_id", f"{tokenize_sql('text')} AS tokens")
        .filter(f"size(tokens) >= {rules.shortest_item}")
        .distinct()
    )
    # Names are undetectable in all-lowercase or all-caps copies, so add a variant that ignores them.
    variants = array(template_sql("tokens", with_names) for with_names in (True, False))
    templates = items.selectExpr(
        "*",
        f"least(size(tokens), {rules.window}) AS width",
        f"explode({variants}) AS template",
    )
    windows = _explode_windows(templates, rules.window).selectExpr(
        "key",
        "width",
        "item_id",
        "xxhash64(tokens) AS wording",
        "size(tokens) AS item_tokens",
        "start AS item_start",
        "slice(template, start + 1, width) AS entries",
        "transform(slice(tokens, start + 1, width), token -> lower(token)) AS item_values",
    )
    return windows.distinct()


def _extract_excerpts(
    docs: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the ``windows`` each document shares with any item, and their digest as ``excerpt``.

    Window starts are relative to the first one, the ``origin``. The full corpus scan handles only
    hashes; the few documents with a hit are then read again.
    """
    widths = [
        width for (width,) in item_windows.select("width").distinct().collect()
    ] or [rules.window]
    texts = select_texts_with_id(docs)
    templates = texts.selectExpr(
        "doc_id", f"{template_sql(tokenize_sql('text'))} AS template"
    )
    with_widths = templates.selectExpr("*", f"explode({array(widths)}) AS width")
    item_keys = broadcast_if_small(
        materialize(item_windows.select("key").distinct(), "item-keys"), "32"
    )
    doc_keys = _explode_windows(with_widths, rules.window).select(
        "doc_id", "start", "width", "key"
    )
    hit_aggs = {"hits": "sort_array(collect_set((start, width, key)))"}
    hits = materialize(
        aggregate(doc_keys.join(item_keys, "key", "semi"), ["doc_id"], hit_aggs), "hits"
    )

    values_expr = (
        "transform(slice(tokens, hit.start + 1, hit.width), token -> lower(token))"
    )
    struct_expr = f"named_struct('start', hit.start - origin, 'key', hit.key, 'doc_values', {values_expr})"
    # Referencing the tokens twice makes Spark compute them once per document, not once per hit.
    windows_expr = f"IF(size(tokens) > 0, transform(hits, hit -> {struct_expr}), NULL)"
    return (
        texts.join(broadcast_if_small(hits, "64 + 40 * size(hits)"), "doc_id")
        .selectExpr(
            "doc_id",
            "hits",
            "hits[0].start AS origin",
            f"{tokenize_sql('text')} AS tokens",
        )
        .selectExpr("doc_id", "origin", f"{windows_expr} AS windows")
        .selectExpr("*", "unhex(sha2(to_json(windows), 256)) AS excerpt")
    )


def _find_occurrences(excerpt_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per excerpt, item and offset, with a ``cells`` entry per matched token."""
    row_bytes = "128 + 24 * width + octet_length(concat_ws(' ', entries, item_values))"
    joined = excerpt_windows.join(
        broadcast_if_small(item_windows, row_bytes), "key"
    ).selectExpr(
        "*", "start - item_start AS shift", "doc_values = item_values AS verbatim"
    )
    group_keys = ["excerpt", "item_id", "wording", "item_tokens", "shift"]
    # A window of mostly placeholders matches any numeric table, so it must either match verbatim or
    # share its offset with a distinctive window of the same item.
    is_distinctive = (
        f"verbatim OR 2 * size(filter(entries, e -> {is_placeholder('e')})) <= width"
    )
    is_supported = f"bool_or({is_distinctive}) OVER (PARTITION BY {', '.join(group_keys)}) AS is_backed"
    supported = joined.selectExpr("*", is_supported).filter("is_backed")
    tokens = supported.selectExpr(
        "*", "posexplode(entries) AS (step, entry)"
    ).selectExpr("*", "item_start + step AS place")
    token_aggs = {
        "is_slot": f"bool_or({is_placeholder('entry')})",
        "verbatim": "bool_or(verbatim)",
        "changed": "bool_or(item_values[step] <> get(doc_values, step))",
        "asked": "min(xxhash64(item_values[step]))",
        "binding": "min(xxhash64(item_values[step], get(doc_values, step)))",
    }
    token_matches = aggregate(tokens, [*group_keys, "place"], token_aggs)
    return aggregate(
        token_matches,
        group_keys,
        {"cells": f"collect_list((place, {', '.join(token_aggs)}))"},
    )


def _filter_valid_occurrences(occurrences: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the occurrences that meet the length and consistency thresholds, with their metrics."""

    def meets_min_length(count_col: str) -> str:
        coverage_threshold = f"{double(rules.enough_share)} * item_tokens"
        return f"{count_col} >= least({rules.enough_tokens}, {coverage_threshold})"

    # Each repeated placeholder value either reuses an earlier binding or introduces a new one.
    reused, repeats = (
        f"size(slots) - size(array_distinct(slots.{field}))"
        for field in ("binding", "asked")
    )
    with_metrics = occurrences.selectExpr(
        "*",
        "filter(cells, cell -> cell.is_slot) AS slots",
        "size(cells) AS matched_tokens",
        "size(filter(cells, cell -> cell.verbatim)) AS verbatim_tokens",
    ).selectExpr("*", f"coalesce(try_divide({reused}, {repeats}), 1D) AS consistency")
    is_consistent = f"consistency >= {double(rules.least_consistency)}"
    return with_metrics.filter(
        f"{meets_min_length('verbatim_tokens')} OR ({meets_min_length('matched_tokens')} AND {is_consistent})"
    ).selectExpr(
        "excerpt",
        "item_id",
        "shift + array_min(cells.place) AS first_token",
        "shift + array_max(cells.place) AS last_token",
        "matched_tokens",
        "matched_tokens / item_tokens AS coverage",
        "size(filter(slots, slot -> slot.changed)) AS changed_slots",
        "consistency",
    )


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-``excerpt`` mapping and the valid item occurrences per excerpt."""
    item_windows = materialize(_build_item_windows(benchmark, rules), "item-windows")
    excerpts = materialize(_extract_excerpts(docs, item_windows, rules), "excerpts")
    windows = excerpts.dropDuplicates(["excerpt"]).selectExpr(
        "excerpt", "inline(windows)"
    )
    return excerpts.drop("windows").distinct(), _filter_valid_occurrences(
        _find_occurrences(windows, item_windows), rules
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in ``docs``.

    The columns are ``doc_id``, ``item_id``, ``first_token`` and ``last_token`` in the document,
    ``matched_tokens``, their ``coverage`` of the item, the number of ``changed_slots`` and their
    ``consistency``. A sufficiently long verbatim span matches regardless of its context. To screen
    a whole corpus without listing every pair, use :func:`find_contaminated_documents`.

    Null and empty texts match nothing. Documents with a null id are skipped, but items with a null
    id are still matched. Duplicate rows on either side count once.
    """
    with scratch_scope() as scratch:
        doc_excerpts, matches = _match_excerpts(docs, benchmark, rules)
        joined = join_lookup_salted(
            doc_excerpts, matches, ["excerpt"], spread_by="doc_id"
        )
        doc_matches = with_columns(
            joined, {name: f"origin + {name}" for name in ("first_token", "last_token")}
        )
        doc_matches = doc_matches.filter("matched_tokens > 0").drop("excerpt", "origin")
        return scratch.result(doc_matches, "benchmark-matches")


def find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per ``doc_id`` for which :func:`find_benchmark_matches` would find a match.

    Each row has ``n_matches``, the total ``matched_tokens`` and ``changed_slots``, and the highest
    ``coverage``. An id with several distinct texts gets the maximum of each metric.
    """
    with scratch_scope() as scratch:
        doc_excerpts, matches = _match_excerpts(docs, benchmark, rules)
        summaries = aggregate(matches, ["excerpt"], _SUMMARY_AGGREGATES)
        joined = join_lookup_salted(
            doc_excerpts, summaries, ["excerpt"], spread_by="doc_id"
        )
        max_aggs = {name: f"max({name})" for name in _SUMMARY_AGGREGATES}
        contaminated = aggregate(joined.filter("n_matches > 0"), ["doc_id"], max_aggs)
        return scratch.result(contaminated, "contaminated-documents")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, leaving all other rows unchanged."""
    contaminated = find_contaminated_documents(docs, benchmark, rules).select("doc_id")
    return select_columns(
        docs.join(broadcast_if_small(contaminated), "doc_id", "left_anti"), docs.columns
    )
