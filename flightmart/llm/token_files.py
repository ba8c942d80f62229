"""A binary format for tokenized corpora, with Elias-Fano encoded document boundaries.

A corpus is a folder of ``part-*.tokens`` files in ascending ``doc_id`` order and a Parquet
``manifest``, which is written last and lists them. Each file has this little-endian layout:

1. the concatenated token ids of its documents, two or four bytes each, ready to be memory-mapped;
2. the document boundaries, Elias-Fano encoded;
3. the document ids relative to the minimum id, Elias-Fano encoded;
4. a fixed-size footer.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    bounded_slices,
    split_bytes,
    unpack_items,
    lengths_to_offsets,
)
from flightmart.llm.elias_fano import EliasFano
from flightmart.llm.tokenizing import ID_TYPE, JsonTokenizer
from flightmart.llm.workers import (
    create_output_folder,
    open_file,
    prepare_workers,
    published_file,
)
from flightmart.sources.files import Folder

MAGIC = b"EFTOKEN1"

# Token count, boundary bytes, document id bytes, minimum document id, bytes per token, magic.
_FOOTER_STRUCT = struct.Struct("<QQQqB8s")
_FILE_STATS_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_PER_BATCH = 1 << 14
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: JsonTokenizer, end_id: int
) -> None:
    """Tokenize the documents into a new or empty folder, one file per ``doc_id`` range.

    A null or empty text is stored as just ``end_id``. Every row is written: null ids sort first,
    and rows with the same id are ordered by text.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    location = create_output_folder(spark, folder)
    id_type = (
        np.dtype("<u2")
        if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16
        else ID_TYPE
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    # Encode inside the writer to avoid a second Python worker per task.
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = unpack_items(
            broadcast_tokenizer.value.encode(texts), ID_TYPE
        )
        return (
            np.insert(token_ids.astype(id_type), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    partitioned = documents.select("doc_id", "text").repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    file_stats = ordered.mapInArrow(
        partial(_write_file, location, encode), _FILE_STATS_SCHEMA
    )
    # An unpartitioned window is safe here, as there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the files of a corpus with their ``doc_id`` range, counts and starting token offset."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
    prepare_workers(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, folder).select("file", "start").repartition(n_partitions)
    )
    reader = partial(_read_files, Folder(spark, folder).location)
    return files.mapInArrow(
        reader, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random access to the documents of an open token file, by zero-based index."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer = stream.read_at(
            _FOOTER_STRUCT.size, max(0, stream.size() - _FOOTER_STRUCT.size)
        )
        if len(footer) < _FOOTER_STRUCT.size or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        n_tokens, boundary_bytes, doc_id_bytes, self._lowest_id, bytes_per_token, _ = (
            _FOOTER_STRUCT.unpack(footer)
        )
        index = stream.read_at(
            boundary_bytes + doc_id_bytes, n_tokens * bytes_per_token
        )
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._doc_ids = (
            EliasFano.from_bytes(index[boundary_bytes:]) if doc_id_bytes else None
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens(*self.offsets(number, number + 1))

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents in ``[start, stop)``, plus the final end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of documents in ``[start, stop)``."""
        if self._doc_ids is None:
            return pa.nulls(stop - start, pa.int64())
        positions = np.arange(start, stop) - (len(self) - self._doc_ids.count)
        relative_ids = self._doc_ids.take(np.maximum(positions, 0)).view(np.int64)
        return pa.array(relative_ids + self._lowest_id, mask=positions < 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``."""
        bytes_per_token = self._id_type.itemsize
        data = self._stream.read_at(
            (stop - start) * bytes_per_token, start * bytes_per_token
        )
        return np.frombuffer(data, self._id_type)


def _write_file(
    folder: str,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a token file and yield the file's statistics.

    ``encode`` returns the concatenated token ids and the token count of each document.
    """
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.tokens"
    doc_ids, lengths = [], []
    with published_file(f"{folder}/{file_name}") as stream:
        for batch in chain([first_batch], batches):
            token_ids, sizes = encode(batch["text"])
            stream.write(token_ids)
            lengths.append(sizes)
            # Copy, because a view would keep the whole batch in memory.
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        non_null_ids = np.concatenate(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        min_doc_id, max_doc_id = (
            non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
        )
        encoded_boundaries = EliasFano.of(offsets).to_bytes()
        encoded_doc_ids = (
            EliasFano.of(non_null_ids - min_doc_id).to_bytes()
            if len(non_null_ids)
            else b""
        )
        sizes = (offsets[-1], len(encoded_boundaries), len(encoded_doc_ids))
        footer = _FOOTER_STRUCT.pack(*sizes, min_doc_id or 0, token_ids.itemsize, MAGIC)
        stream.write(encoded_boundaries + encoded_doc_ids + footer)
    file_stats = {
        "first_doc_id": min_doc_id,
        "last_doc_id": max_doc_id,
        "n_documents": len(offsets) - 1,
        "n_tokens": offsets[-1],
    }
    columns = {
        column: pa.array([value], pa.int64()) for column, value in file_stats.items()
    }
    yield pa.record_batch({"file": [file_name], **columns})


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{manifest_entry['file']}") as stream:
            yield from _iter_document_batches(
                TokenFile(stream), manifest_entry["start"]
            )


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(file), _DOCUMENTS_PER_BATCH):
        stop = min(start + _DOCUMENTS_PER_BATCH, len(file))
        doc_ids = file.doc_ids(start, stop)
        all_offsets = file.offsets(start, stop)
        for chunk in bounded_slices(all_offsets, _TOKENS_PER_BATCH):
            offsets = all_offsets[chunk.start : chunk.stop + 1]
            token_ids = file.tokens(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": split_bytes(token_ids, offsets - offsets[0]),
                }
            )
