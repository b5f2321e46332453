"""Jobs that run each corpus operator on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comeback.llm.decontamination import find_contaminated_documents
from comeback.llm.embedding_dedup import cluster_embeddings
from comeback.llm.language import fit_profiles, identify_languages
from comeback.llm.licenses import join_distinct_labels, scan_licenses
from comeback.llm.line_dedup import drop_repeated_lines
from comeback.llm.mixing import mix_with_temperature
from comeback.llm.quality import fit_quality_model, score_quality
from comeback.llm.simhash import simhash_components
from comeback.llm.substring_dedup import remove_passages, find_repeated_passages
from comeback.llm.tables import HOLDOUT_CONDITION, read
from comeback.llm.url_filter import UrlRule, classify_urls, label_pages
from comeback.operators.frames import aggregate

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
QUALITY_THRESHOLD = 0.3

_KEPT_TEXT_SHA256 = "sha2(coalesce(text, ''), 256) AS kept_sha256"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to host reputation."""
    pages = read(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_pages(pages), URL_RULES
    ).drop("url")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The base columns cover only mentions of a license name."""
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    return scanned.selectExpr(
        "*", "filter(matches, m -> m.is_mention) AS mentions"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS BIGINT) AS n_base",
        "array_min(mentions.first_word) AS first_word",
        "array_max(mentions.first_word) AS last_word",
        f"{join_distinct_labels('mentions')} AS base_labels",
        "labels",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the holdout labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    )
    prediction_expr = f"CAST(score >= {QUALITY_THRESHOLD}D AS INT) AS predicted"
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, match count and overlap."""
    docs = read(spark, data_dir, "documents")
    contaminated = find_contaminated_documents(docs, read(spark, data_dir, "benchmark"))
    metric_cols = contaminated.drop("doc_id").columns
    report = (
        docs.select("doc_id")
        .join(contaminated, "doc_id", "left")
        .fillna(0, metric_cols)
    )
    return report.selectExpr("doc_id", "n_matches > 0 AS contaminated", *metric_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate cluster."""
    return simhash_components(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted without the holdout set."""
    docs = read(spark, data_dir, "documents")
    profiles = fit_profiles(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    return identify_languages(docs.select("doc_id", "text"), profiles).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest ID in its cluster."""
    return cluster_embeddings(read(spark, data_dir, "embeddings"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced, shuffled training set with one row per sampled copy of a document."""
    return mix_with_temperature(read(spark, data_dir, "documents"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped per document and a hash of the retained text."""
    deduplicated = drop_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr("doc_id", "n_lines", "n_dropped", _KEPT_TEXT_SHA256)


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate and source passage counts and a hash of its retained text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    passages = find_repeated_passages(docs)
    roles = passages.selectExpr(
        "stack(2, doc_id, true, source_id, false) AS (doc_id, repeats)"
    )
    counts = {
        "n_passages": "count_if(repeats)",
        "times_repeated": "count_if(NOT repeats)",
    }
    return (
        remove_passages(docs, passages)
        .selectExpr("doc_id", "removed_words", _KEPT_TEXT_SHA256)
        .join(aggregate(roles, ["doc_id"], counts), "doc_id", "left")
        .fillna(0, list(counts))
        .selectExpr(
            "doc_id",
            "n_passages + times_repeated > 0 AS shares_passage",
            *counts,
            "removed_words",
            "kept_sha256",
        )
    )
