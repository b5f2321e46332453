"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.frames import create_small_table
from comeback.operators.joins import BROADCAST_BYTES_SETTING

# Disable broadcasts so that every join uses the strategy it would use on a very large corpus.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SYLLABLES = {
    "aa": "ka to mi ra su ne lo pa ki yu".split(),
    "bb": "sch ber ung ein zü pf lich keit ö tz".split(),
    "cc": "да не ко ры ши во лю бя ть жи".split(),
}


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "aa") -> str:
    """Generate a single line of random words."""
    return " ".join(generate_words(seed, count, lang))


def create_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_small_table(spark, rows, "doc_id long, text string").repartition(3)


def add_passthrough_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose value is their own name, to check that a transformation preserves them."""
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging Python sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
