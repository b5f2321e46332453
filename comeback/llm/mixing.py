"""Mix sources to target weights by Poisson resampling, using only Spark built-in functions.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's
copy count is drawn from a Poisson distribution with that mean. The draw is a hash of the document,
so the mix is deterministic across retries, clusters and file layouts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.config import SEED
from comeback.functions.draws import random_uniform
from comeback.functions.sql import double, finite_or_null
from comeback.operators.frames import aggregate, select_columns, unique_column_name
from comeback.operators.joins import join_lookup_salted, fits_broadcast
from comeback.sources.workspace import materialize

TEXT_BYTES = "octet_length(text)"

# Rows with a null id are identified by their text.
_DOC_IDENTITY_EXPRS = ("doc_id", "IF(doc_id IS NULL, text, NULL)")
# Null-safe join key, so that a null source matches like any other value.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def compute_source_sizes(docs: DataFrame, size_expr: str = TEXT_BYTES) -> DataFrame:
    """Return the total ``size`` per ``source``, including null. Pass "1" to count documents."""
    agg_exprs = {"size": f"coalesce(CAST(sum({size_expr}) AS DOUBLE), 0D)"}
    return materialize(aggregate(docs, ["source"], agg_exprs), "source-sizes")


def compute_temperature_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a ``weight`` that upsamples small sources: exponent 1 is proportional, 0 uniform."""
    return sizes.selectExpr("source", f"pow(size, {double(exponent)}) AS weight")


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Return each source's sampling ``rate`` for a mix ``epochs`` times the size of the corpus.

    Weights are relative, and multiple weights for a source are summed. A source gets rate 0 if it
    is empty or has no positive, finite weight; the remaining sources then make up the whole mix.
    """
    if not 0 <= epochs < float("inf"):
        raise ValueError("epochs must be finite and not negative.")
    valid_weights = weights.filter(f"{finite_or_null('weight')} > 0")
    source_weights = aggregate(
        valid_weights, ["source"], {"weight": "sum(CAST(weight AS DOUBLE))"}
    )
    sources = sizes.selectExpr("source", "size", f"{_SOURCE_KEY} AS key").join(
        source_weights.selectExpr("weight", f"{_SOURCE_KEY} AS key"), "key", "left"
    )
    total_size, total_weight = sources.selectExpr(
        "sum(size)", "sum(IF(size > 0, weight, 0))"
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rate_expr = f"coalesce(try_divide(weight * {double(scale)}, size), 0D)"
    return sources.selectExpr("source", f"{rate_expr} AS rate")


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson ``cdf`` for each source ``key``, starting at the minimum count ``least``.

    Counts beyond nine standard deviations (plus 20 in the upper tail) are too rare for a 53-bit
    draw to reach. Probability masses are accumulated from successive ratios in log space, since
    ``exp(-rate)`` underflows for large rates.
    """
    window = "OVER (PARTITION BY key ORDER BY k ROWS UNBOUNDED PRECEDING)"
    counts = rates.filter("rate > 0").selectExpr(
        f"{_SOURCE_KEY} AS key",
        "rate",
        "posexplode(sequence(greatest(floor(rate - 9 * sqrt(rate)), 0L), "
        "ceil(rate + 9 * sqrt(rate)) + 20)) AS (step, k)",
    )
    masses = counts.selectExpr(
        "*", f"exp(sum(IF(step = 0, 0D, ln(rate / k))) {window}) AS mass"
    )
    cdf = masses.selectExpr(
        "*", f"sum(mass) {window} / sum(mass) OVER (PARTITION BY key) AS p"
    )
    table_expr = "named_struct('least', min(k), 'cdf', sort_array(collect_list(p)))"
    return aggregate(cdf, ["key"], {"poisson": table_expr})


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, in globally random order.

    ``rates`` has one finite ``rate`` per ``source``; documents from other sources are dropped. The
    result has the columns of ``docs``, a 1-based ``copy_no``, and ``shuffle_key``, a number from 0
    to 1 that orders partitions and rows. Duplicate rows get the same draw and are each replicated.
    Null and empty texts are replicated at their source's rate.
    """
    docs = docs.drop("copy_no", "shuffle_key")
    key_col, poisson_col, copies_col = (
        unique_column_name(name, docs) for name in ("key", "poisson", "copies")
    )
    cdf_tables = materialize(
        _build_poisson_cdf_tables(rates).toDF(key_col, poisson_col), "poisson-tables"
    )

    keyed_docs = docs.selectExpr("*", f"{_SOURCE_KEY} AS {key_col}")
    if fits_broadcast(
        cdf_tables, f"96 + octet_length({key_col}) + 8 * size({poisson_col}.cdf)"
    ):
        docs_with_cdf = keyed_docs.join(cdf_tables.hint("broadcast"), key_col)
    else:
        docs_with_cdf = join_lookup_salted(
            keyed_docs, cdf_tables, [key_col], spread_by="doc_id"
        )

    draw_expr = random_uniform(seed, "copies", _DOC_IDENTITY_EXPRS)
    inverse_cdf_expr = f"{poisson_col}.least + array_size(filter({poisson_col}.cdf, p -> p <= {draw_expr}))"
    copy_numbers_expr = f"IF({copies_col} > 0, sequence(1L, {copies_col}), NULL)"
    replicated = docs_with_cdf.selectExpr(
        "*", f"{inverse_cdf_expr} AS {copies_col}"
    ).selectExpr("*", f"explode({copy_numbers_expr}) AS copy_no")
    order_expr = random_uniform(seed, "order", [*_DOC_IDENTITY_EXPRS, "copy_no"])
    mixed = select_columns(replicated, [*docs.columns, "copy_no"]).selectExpr(
        "*", f"{order_expr} AS shuffle_key"
    )

    # Keys are uniform, so equal-width ranges are balanced without a sampling pass for boundaries.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = expr(f"CAST(shuffle_key * {num_partitions} AS INT)")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix_with_temperature(
    docs: DataFrame, exponent: float = 0.5, epochs: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Mix sources so that each one's share of the text is proportional to ``size ** exponent``."""
    sizes = compute_source_sizes(docs)
    rates = compute_sampling_rates(
        sizes, compute_temperature_weights(sizes, exponent), epochs
    )
    return mix_sources(docs, rates, seed)
