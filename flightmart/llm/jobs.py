"""Jobs that run each corpus operator over a full table with its production settings.

A job takes a Spark session and the directory containing ``documents``, ``pages`` or ``embeddings``
as ``<table>.parquet``. When an operator produces text, ids or files, the job reports their digests
so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import bpe
from flightmart.llm.captures import assemble_captures, resolve_revisits
from flightmart.llm.columns import null_as_empty, words
from flightmart.llm.embeddings import cluster_embeddings
from flightmart.llm.licenses import scan_licenses
from flightmart.llm.packing import chunk_documents, pack_chunks
from flightmart.llm.quality import evaluate_quality
from flightmart.llm.scans import ensure_scan_parallelism
from flightmart.llm.sharding import hash_prefix, write_shards
from flightmart.llm.simhash import near_duplicate_groups
from flightmart.llm.substrings import remove_repeated_passages
from flightmart.llm.token_files import read_token_files, write_token_files
from flightmart.llm.tokenizing import JsonTokenizer, token_count, resolve_tokenizer_path
from flightmart.llm.warc import PAGE_ID_FIELD, read_warc, write_warc
from flightmart.runtime import new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2
BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks for packing, each with its token ``ids`` and their checksum."""
    tokenizer = JsonTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return chunk_documents(documents, tokenizer, PACKING_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def best_fit_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's sequence and offset."""
    documents = ensure_scan_parallelism(read_table(spark, source_dir))
    return pack_chunks(build_training_chunks(documents, tokenizer_dir).drop("ids"))


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of three."""
    groups = near_duplicate_groups(
        ensure_scan_parallelism(read_table(spark, source_dir))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_pair_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE, tokenizer_dir))
    documents = ensure_scan_parallelism(read_table(spark, source_dir))
    return bpe.encode_and_decode(documents, ranks).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, read them back, and summarise each document."""
    target_dir = output_dir or new_scratch_folder(spark, "tokens")
    tokenizer = JsonTokenizer(
        resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    )
    write_token_files(
        read_table(spark, source_dir), target_dir, tokenizer, TOKEN_FILE_END_ID
    )
    reloaded = read_token_files(spark, target_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def hash_sharding(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 32 MiB of text and return each document's shard."""
    target_dir = output_dir or new_scratch_folder(spark, "shards")
    return write_shards(read_table(spark, source_dir), target_dir).select(
        "doc_id",
        "shard",
        hash_prefix("shard").alias("hash_prefix"),
        F.octet_length(null_as_empty("text")).cast("long").alias("n_bytes"),
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    best_match = F.get("licenses", 0)
    return scan_licenses(ensure_scan_parallelism(read_table(spark, source_dir))).select(
        "doc_id",
        *(best_match[field].alias(field) for field in ("license", "dice", "passage")),
        F.concat_ws(",", F.sort_array("licenses.license")).alias("all_licenses"),
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise each page's capture."""
    target_dir = output_dir or new_scratch_folder(spark, "archives")
    write_warc(read_table(spark, source_dir, "pages"), target_dir)
    captures = resolve_revisits(
        assemble_captures(read_warc(spark, target_dir).drop("payload"))
    )
    resolved_response = F.coalesce("original.response", "response")
    return captures.select(
        _page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        _page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        F.get("requests", 0)["start_line"].alias("request_line"),
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each document against the base rules and the thresholds for its language and source."""
    return evaluate_quality(
        ensure_scan_parallelism(read_table(spark, source_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_signals").alias("failed_signals"),
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every repeated passage of 35 words or more and hash the remaining text."""
    text_digest = F.sha2(F.concat_ws(" ", words("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(
        read_table(spark, source_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def embedding_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95; keep one per cluster."""
    return cluster_embeddings(read_table(spark, source_dir, "embeddings"))


def _page_id(metadata_col: str) -> Column:
    return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("long")


_JOBS = (
    quality_rules,
    license_scan,
    simhash_near_dedup,
    substring_dedup,
    embedding_near_dedup,
    byte_pair_round_trip,
    best_fit_packing,
    token_file_round_trip,
    hash_sharding,
    warc_round_trip,
)

JOBS = {job.__name__: job for job in _JOBS}
