"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every result
is materialized before the next stage reads it, so losing an executor only recomputes part of one
stage. The first stage drops null, empty and very short texts, and the second drops duplicate rows.
Extra columns pass through until the packing stage. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.columns import restore_columns, alias_passthrough_columns
from flightmart.llm.jobs import read_table, build_training_chunks
from flightmart.llm.packing import pack_chunks
from flightmart.llm.quality import filter_quality
from flightmart.llm.scans import ensure_scan_parallelism
from flightmart.llm.simhash import drop_near_duplicates
from flightmart.llm.substrings import remove_repeated_passages
from flightmart.runtime import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents that become empty."""
    deduped_df = remove_repeated_passages(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("n_removed") == 0
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return restore_columns(remaining_df.withColumn("n_chars", n_chars), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids and packed position."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, ensure_scan_parallelism(docs), sf_dir))
    return docs
