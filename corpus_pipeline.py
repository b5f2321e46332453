"""A five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the session, the previous stage's output, and the folder containing the corpus
tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from comeback.llm.decontamination import drop_contaminated
from comeback.llm.language import fit_profiles, filter_known_languages
from comeback.llm.line_dedup import drop_repeated_lines
from comeback.llm.mixing import mix_with_temperature
from comeback.llm.simhash import drop_near_duplicates
from comeback.llm.tables import HOLDOUT_CONDITION, read
from comeback.operators.frames import select_columns, unique_column_name
from comeback.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_known_languages(
        docs, fit_profiles(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but one. No rows are dropped."""
    # Temporarily rename colliding input columns so that the line counts do not overwrite them.
    temp_names = {
        name: unique_column_name(f"own_{name}", docs)
        for name in ("n_lines", "n_dropped")
    }
    deduped_df = drop_repeated_lines(docs.withColumnsRenamed(temp_names)).drop(
        *temp_names
    )
    restored_df = deduped_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return select_columns(restored_df, docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Emptied texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, then shuffle. Return one row per copy."""
    return mix_with_temperature(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
