"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage reads the previous stage's full output from a Parquet table in the cluster's shared directory, so losing
an executor reruns at most one stage's tasks. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.decontamination import decontaminate
from claimlake.llm.documents import columns_except, restore_columns
from claimlake.llm.jaccard_join import near_duplicate_groups
from claimlake.llm.line_dedup import remove_repeated_line_chunks
from claimlake.llm.mixing import mix_sources
from claimlake.llm.quality import fit_quality, score_quality
from claimlake.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_documents,
    read_trusted_doc_ids,
)
from claimlake.sources.scratch import materialize, releases_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and the trusted labels, then drop the documents it rejects.

    Null, empty and blank texts are dropped. If ``docs`` has no trusted documents, all other texts are kept.
    """
    scored_df = score_quality(
        _pack_columns(docs), fit_quality(docs, read_trusted_doc_ids(spark, sf_dir))
    )
    return _unpack_columns(scored_df.filter("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line chunks. Drop documents that lose every line, but keep those that had none."""
    deduped_df = remove_repeated_line_chunks(_pack_columns(docs))
    return _unpack_columns(
        deduped_df.filter("n_removed_lines < greatest(n_lines, 1)"),
        docs,
        edited="n_removed_lines > 0",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words are not grouped and are kept."""
    return _unpack_columns(
        near_duplicate_groups(_pack_columns(docs)).filter("is_representative"), docs
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark phrases. Drop documents that lose every word, but keep those that had none."""
    decontaminated_df = decontaminate(
        _pack_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    cleaned_df = decontaminated_df.filter("n_hit < greatest(n_words, 1)").withColumn(
        "text", F.col("clean_text")
    )
    return _unpack_columns(cleaned_df, docs, edited="contaminated")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle the training mixture: one row per document copy, with n_copies, copy and shuffle_key."""
    return mix_sources(docs, SOURCE_WEIGHTS, default_weight=1.0)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in ``sf_dir``."""
    return _materialize_stages(STAGES, spark, sf_dir)


@releases_scratch
def _materialize_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``stages`` and return the materialized final output. Intermediate tables are deleted once it is written."""
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    return materialize(
        stage(spark, _materialize_stages(upstream_stages, spark, sf_dir), sf_dir)
    )


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack every column except ``text`` into the ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select(
        F.col("doc_id").alias("doc_id"),
        "text",
        F.struct(*columns_except(docs, "text")).alias("row"),
    )


def _unpack_columns(
    result_df: DataFrame, docs: DataFrame, edited: str = "false"
) -> DataFrame:
    """Restore ``result_df`` to the schema of ``docs``, recomputing n_chars for rows matching the ``edited`` predicate."""
    if "n_chars" not in docs.columns:
        return restore_columns(result_df, docs, ["text"])
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated_df = result_df.withColumn(
        "n_chars", F.when(F.expr(edited), text_length).otherwise(F.col("row.n_chars"))
    )
    return restore_columns(updated_df, docs, ["text", "n_chars"])
