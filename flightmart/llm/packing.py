"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark chunks the documents and counts the chunks by length. The plan is built from that histogram
alone, and each chunk is then assigned a sequence and offset from its rank by length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.columns import restore_columns, alias_passthrough_columns
from flightmart.llm.pack_plan import PackingPlan
from flightmart.llm.tokenizing import (
    ID_BYTES,
    CachingEncoder,
    token_count,
    with_token_ids,
)
from flightmart.llm.workers import prepare_workers
from flightmart.operators.numbering import number_rows
from flightmart.runtime import written

SEQUENCE_LENGTH = 2048


def chunk_documents(
    documents: DataFrame,
    encoder: CachingEncoder,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``ids``. Null
    or empty text yields one chunk containing only ``end_id``. Each row is treated as a separate
    document, regardless of its id.
    """
    encoded = with_token_ids(documents.select("doc_id", "text"), encoder, end_id)
    chunk_bytes = capacity * ID_BYTES
    chunks = F.expr(
        f"transform(sequence(1, length(ids), {chunk_bytes}), at -> substr(ids, at, {chunk_bytes}))"
    )
    return encoded.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both starting at zero with no gaps.

    Every row, including duplicates, is assigned exactly once, and other columns pass through.
    Ties on ``length`` are broken by ``doc_id`` and ``piece``, so the result does not depend on
    partitioning.
    """
    prepare_workers(chunks.sparkSession)
    sort_keys = ["length", "doc_id", "piece"]
    materialised = written(
        alias_passthrough_columns(chunks, *sort_keys).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    plan = PackingPlan.of(_length_histogram(materialised, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ranked = number_rows(
        materialised.select(*sort_keys, "row"), [*sort_keys, "row"], "rank"
    )
    positions = ranked.select(
        "row", assign_positions(F.col("rank") - 1).alias("place")
    ).select("row", "place.*")
    return restore_columns(
        materialised.join(positions, "row"), chunks, "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    """Count chunks by length, collecting at most ``capacity + 1`` rows to the driver."""
    length_bucket = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not from 1 to {capacity} tokens long."
        )
    return histogram
