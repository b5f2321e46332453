"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before the search, so identical copies do not add to its cost.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from comeback.llm.batches import make_text_udf
from comeback.llm.components import connected_components
from comeback.llm.pigeonhole import find_close_pairs
from comeback.llm.tables import select_texts_with_id
from comeback.operators.frames import aggregate, select_columns
from comeback.operators.joins import join_lookup_salted, broadcast_if_small
from comeback.sources.workspace import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
# Bits are summed in one-byte counters, eight per machine word, which overflow above 255.
_HASHES_PER_SUM = 255


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in over half of the text's XXH64 shingle hashes, as a signed int.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    partial_sums = np.add.reduceat(bits, np.arange(0, len(bits), _HASHES_PER_SUM))
    majority = 2 * partial_sums.view(np.uint8).sum(axis=0) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "little", signed=True)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row with a non-null id.

    All fingerprint pairs within Hamming distance ``max_distance`` are connected, with no false
    negatives. ``component_id`` is the smallest id in the connected component. Texts that are null or
    have no words get fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    """
    fingerprint_udf = make_text_udf(
        lambda text: fingerprint(text, shingle_words), "long"
    )
    with scratch_scope() as scratch:
        hashed_docs = select_texts_with_id(docs).select(
            "doc_id", fingerprint_udf("text").alias("fingerprint")
        )
        hashed_docs = materialize(hashed_docs, "fingerprints")
        fingerprints = materialize(
            aggregate(hashed_docs, ["fingerprint"], {"node": "min(doc_id)"}), "prints"
        )
        components = connected_components(find_close_pairs(fingerprints, max_distance))
        labels = fingerprints.join(components, "node", "left").selectExpr(
            "fingerprint", "coalesce(component_id, node) AS component_id"
        )
        labelled_docs = join_lookup_salted(
            hashed_docs, labels, ["fingerprint"], spread_by="doc_id"
        )
        return scratch.result(
            labelled_docs.select("doc_id", "fingerprint", "component_id"), "simhash"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per component, choosing the smallest id, plus all rows with a null id."""
    with scratch_scope() as scratch:
        agg_exprs = {
            "is_first": "bool_and(doc_id = component_id)",
            "n_rows": "count(*)",
        }
        doc_stats = aggregate(
            simhash_components(docs, shingle_words, max_distance), ["doc_id"], agg_exprs
        )
        duplicate_ids = scratch.result(
            doc_stats.filter("NOT is_first OR n_rows > 1"), "near-duplicates"
        )

    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    duplicate_canonical_ids = duplicate_ids.filter("is_first")
    if duplicate_canonical_ids.count():
        canonical_docs = docs.join(
            broadcast_if_small(duplicate_canonical_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_docs.dropDuplicates(["doc_id"])
        )
    return select_columns(deduplicated, docs.columns)
