"""Write pages to WARC files and read WARC records into DataFrames."""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.llm.columns import null_as_empty
from flightmart.llm.warc_format import (
    Fields,
    build_gzip_record,
    serialize_fields,
    parse_records,
    sha1_base32,
)
from flightmart.llm.workers import (
    BATCH_BYTES,
    create_output_folder,
    open_file,
    prepare_workers,
    published_file,
)
from flightmart.operators.joins import lookup_join
from flightmart.runtime import written

PAGE_ID_FIELD = "page-id"
RECORDS_SCHEMA = """record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, declared_digest string, start_line string,
    fields map<string, string>, payload binary, payload_bytes long, payload_digest string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_FIELDS = ("Content-Type", "application/warc-fields")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_OVERHEAD = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new or empty folder, one WARC file per task.

    Each page produces a request, a response and a metadata record containing its ID. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID stores
    the payload, and the others reference it through revisit records. Ties are broken by highest
    URL, with nulls sorting lowest. Null HTML is treated as empty and a null URL becomes
    ``about:blank``. Record IDs are content-derived, so duplicate rows produce identical records.
    """
    prepare_workers(pages.sparkSession)
    output_uri = create_output_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        F.struct("page_id", "url").alias("page"),
        null_as_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    dedup_candidates = hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    groups = dedup_candidates.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    originals = written(groups.where("n > 1").drop("n"))
    pages_with_originals = lookup_join(hashed_pages, originals, "content").drop(
        "content"
    )
    manifest = pages_with_originals.mapInArrow(
        partial(_write_archive, output_uri, date), "file string"
    )
    manifest.write.parquet(f"{output_uri}/_manifest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files in a folder or matching a glob.

    ``fields`` holds the HTTP headers, or the content of a metadata record, with lowercase keys.
    ``payload_bytes`` and ``payload_digest`` are computed from the payload. Files are streamed, so
    they can be any size. A corrupt file fails the read with an error that includes its path.
    """
    prepare_workers(spark)
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    reader = partial(_read_archives, to_arrow_schema(schema))
    return files.select("path").mapInArrow(reader, schema)


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
    headers = _common_headers("warcinfo", _record_id(folder, filename), date)
    description = serialize_fields(
        [("software", "flightmart"), ("format", "WARC File Format 1.1")]
    )
    with published_file(f"{folder}/{filename}") as stream:
        stream.write(
            build_gzip_record(
                [*headers, ("WARC-Filename", filename), _WARC_FIELDS], description
            )
        )
        for batch in chain([first_batch], batches):
            for row in batch.to_pylist():
                stream.write(b"".join(_iter_page_records(date, **row)))
    yield pa.record_batch({"file": [filename]})


def _iter_page_records(
    date: str, page: dict[str, Any], payload: bytes, original: dict[str, Any] | None
) -> Iterator[bytes]:
    """Yield the request, the response or revisit, and the metadata record of one page."""
    digest = sha1_base32(payload)
    uri = _target_uri(page["url"])
    capture_id = _record_id(page, digest)

    def build_record(
        record_type: str, record_id: str, headers: Fields, block: bytes
    ) -> bytes:
        common_headers = _common_headers(record_type, record_id, date)
        return build_gzip_record(
            [*common_headers, ("WARC-Target-URI", uri), *headers], block
        )

    def build_concurrent_record(
        record_type: str, content_type: tuple[str, str], block: bytes
    ) -> bytes:
        headers = [("WARC-Concurrent-To", capture_id), content_type]
        return build_record(
            record_type, _record_id(capture_id, record_type), headers, block
        )

    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_concurrent_record(
        "request", ("Content-Type", "application/http; msgtype=request"), request
    )

    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    response_head = b"HTTP/1.1 200 OK\r\n%b\r\n" % serialize_fields(http_headers)
    headers = [
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if original in (None, page):
        yield build_record("response", capture_id, headers, response_head + payload)
    else:
        headers += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", _record_id(original, digest)),
            ("WARC-Refers-To-Target-URI", _target_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
        yield build_record("revisit", capture_id, headers, response_head)

    yield build_concurrent_record(
        "metadata", _WARC_FIELDS, serialize_fields([(PAGE_ID_FIELD, page["page_id"])])
    )


def _common_headers(record_type: str, record_id: str, date: str) -> Fields:
    return [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
    ]


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _read_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _read_records(path):
            buffer.append(record)
            buffered_bytes += record["payload_bytes"] + _RECORD_OVERHEAD
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_records(path: str) -> Iterator[dict[str, Any]]:
    with open_file(path) as stream:
        try:
            yield from parse_records(stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
