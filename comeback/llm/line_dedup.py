"""Line-level deduplication of boilerplate shared by many documents (banners, menus, footers).

Bloom filters select the candidate duplicates. Only the candidates are shuffled, as SHA-256 digests,
to get exact counts and to choose the one document that retains each line.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from comeback.llm.batches import make_text_udf
from comeback.llm.repeat_filter import find_duplicate_candidates
from comeback.llm.rewriting import rewrite_texts
from comeback.llm.tables import select_texts_with_id
from comeback.operators.frames import aggregate
from comeback.operators.joins import join_lookup_salted
from comeback.sources.workspace import materialize, scratch_scope

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5

_WHITESPACE = " \t\n\v\f\r"


def _hash_line(line: str, least_length: int) -> bytes | None:
    """Return the SHA-256 digest of the normalized line, or None if it is too short."""
    stripped = line.strip(_WHITESPACE)
    return (
        sha256(stripped.encode().lower()).digest()
        if len(stripped) >= least_length
        else None
    )


def find_duplicate_lines(
    docs: DataFrame, least_length: int, least_documents: int, newest_first: bool
) -> DataFrame:
    """Return the ``doc_id`` and ``digest`` of each duplicate line to remove."""

    def hash_lines(text: str) -> list[bytes]:
        return list(
            dict.fromkeys(_hash_line(line, least_length) for line in text.split("\n"))
        )

    digests = make_text_udf(hash_lines, "array<binary>")("text")
    keys = select_texts_with_id(docs).select(
        "doc_id", explode_outer(digests).alias("digest")
    )
    keys = materialize(keys.filter("digest IS NOT NULL"), "line-keys")
    candidates = materialize(
        find_duplicate_candidates(keys, "xxhash64(digest)"), "suspect-lines"
    )

    retained_id_expr = "max(doc_id)" if newest_first else "min(doc_id)"
    agg_exprs = {"holders": "count(DISTINCT doc_id)", "keeper": retained_id_expr}
    line_stats = aggregate(candidates, ["digest"], agg_exprs)
    duplicates = materialize(
        line_stats.filter(f"holders >= {least_documents}"), "repeated-lines"
    )
    matched = join_lookup_salted(candidates, duplicates, ["digest"], spread_by="doc_id")
    return matched.filter("doc_id <> keeper").select("doc_id", "digest")


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = MIN_LINE_LENGTH,
    least_documents: int = MIN_DOCUMENTS,
    newest_first: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines of ``text`` are compared after trimming whitespace and lowercasing A-Z. A normalized line
    of at least ``least_length`` code points that appears in at least ``least_documents`` documents
    is removed from all but one, which retains every occurrence. That document has the largest
    ``doc_id`` if ``newest_first`` is set, and the smallest otherwise.

    Every row is returned, even if its text becomes empty, and ``n_chars`` is recomputed. A null
    text counts as one empty line and stays null. Duplicate rows count as one document and get the
    same edits. Rows with a null id are not counted and pass through unchanged.
    """

    def remove_lines(
        text: str, digests: list[bytes] | None
    ) -> tuple[str | None, int, int]:
        if not digests:
            return None, text.count("\n") + 1, 0
        lines = text.split("\n")
        digests_to_drop = set(digests)
        retained = [
            line
            for line in lines
            if _hash_line(line, least_length) not in digests_to_drop
        ]
        num_dropped = len(lines) - len(retained)
        return "\n".join(retained) if num_dropped else None, len(lines), num_dropped

    with scratch_scope() as scratch:
        duplicates = find_duplicate_lines(
            docs, least_length, least_documents, newest_first
        )
        edits = aggregate(duplicates, ["doc_id"], {"edits": "collect_set(digest)"})
        edits = scratch.result(edits, "surplus-lines")
    return rewrite_texts(docs, edits, remove_lines, ["n_lines", "n_dropped"])
