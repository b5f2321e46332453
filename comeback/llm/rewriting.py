"""Apply per-document edits to a corpus."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from comeback.llm.batches import make_text_udf
from comeback.operators.frames import select_columns, unique_column_name
from comeback.operators.joins import broadcast_if_small


def rewrite_texts(
    docs: DataFrame,
    edits: DataFrame,
    rewrite_fn: Callable[[str, list | None], tuple],
    count_cols: Sequence[str],
) -> DataFrame:
    """Apply ``rewrite_fn`` to each ``text`` and add the counts it returns as ``count_cols``.

    ``edits`` is a materialized table with one row per ``doc_id`` and an ``edits`` array whose items
    are at most 32 bytes each. If it is small enough to broadcast, the texts are not shuffled.
    ``rewrite_fn`` takes a text and its edits (None if it has none) and returns the new text (None
    to leave it unchanged) followed by the counts. ``n_chars`` is recomputed if present.
    """
    edits_col = unique_column_name("edits", docs)
    result_col = unique_column_name("result", docs)
    lookup = broadcast_if_small(edits, "64 + 40 * size(edits)").toDF(
        "doc_id", edits_col
    )
    result_schema = ", ".join(
        ["changed string", *(f"{name} long" for name in count_cols)]
    )
    text = coalesce(col(result_col)["changed"], "text")
    output_cols = {"text": text} | {name: col(result_col)[name] for name in count_cols}
    rewritten = (
        select_columns(docs.join(lookup, "doc_id", "left"), [*docs.columns, edits_col])
        .withColumn(
            result_col, make_text_udf(rewrite_fn, result_schema)("text", edits_col)
        )
        .withColumns(output_cols)
        .drop(edits_col, result_col)
    )
    if "n_chars" in docs.columns:
        return rewritten.withColumn("n_chars", length("text").cast("long"))
    return rewritten
