"""Write WARC archives, make them seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalising decompresses it once, rewrites each record as a separate gzip member, and stores each
member's offset in a sidecar index. Any task can then seek to any record.

Tasks stream files through ``pyarrow.fs``, so archives can be on a shared disk, HDFS, S3, GCS or
Azure, and a task holds one record in memory at a time. Files are renamed to their final path only
when complete, so task retries leave no partial or duplicate archives.
"""

import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from posixpath import basename, dirname, join
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, left, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm.batches import CHUNK_BYTES
from tallyfit.llm.warc_format import (
    CorruptArchiveError,
    Record,
    format_record,
    payload_digest,
    read_record,
)
from tallyfit.operators.skew import join_by_group, task_count
from tallyfit.sources.files import Files
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import Paths, as_list

INDEX_SUFFIX = ".idx"
COMPRESSION_LEVEL = 1
# Default capture timestamp, used when the caller does not provide one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_GZIP = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_READ_RANGE_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = pa.schema(
    [*_WRITE_RESULT_SCHEMA, ("source", pa.string()), ("error", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder, one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response, and the others become revisits that refer to it and store no
    payload. Null html is treated as empty, and a null URL is omitted. Pages with a null id and
    duplicates of a response's own row are written as responses. Returns each ``archive`` with its
    ``n_records``; empty input produces no archives.
    """
    files = Files(pages.sparkSession, folder)
    files.create_folder(folder)
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256)).alias("content")
    hashed = pages.select("page_id", "url", payload.alias("payload"), content_hash)

    eligible = hashed.where(
        col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    content_groups = eligible.groupBy("content").agg(
        F.min("page_id").alias("original_id"), count("*").alias("n_pages")
    )
    duplicate_groups = materialize(content_groups.where("n_pages > 1").drop("n_pages"))
    with_original_id = join_by_group(
        hashed, duplicate_groups, ["content"], "page_id", "left"
    )
    write = partial(_write_pages, folder=files.uri(folder), date=date, level=level)
    return materialize(
        with_original_id.mapInArrow(write, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )


def normalise_archives(
    spark: SparkSession, inputs: Paths, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite gzip archives into a new folder with one member per record and a sidecar index.

    Record bytes and order are preserved regardless of the input's member boundaries. The sidecar
    ``NAME.idx`` has one JSON line per record with its ``offset``, ``length``, ``record_type``,
    ``record_id`` and ``url``. For each non-empty ``source``, returns the new ``archive``, its
    ``n_records`` and any ``error``. If a source is corrupt, the records before the error are kept.
    """
    files = Files(spark, folder)
    sources = (
        spark.read.format("binaryFile")
        .load(as_list(inputs))
        .select("_metadata.file_path")
    )
    files.create_folder(folder)
    rewrite = partial(_normalise_files, folder=files.uri(folder), level=level)
    return materialize(
        sources.mapInArrow(rewrite, from_arrow_schema(_NORMALISE_RESULT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, adding the ``archive`` path."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_path = col("_metadata.file_path")
    archive = left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    return entries.select(archive.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows. Filter the index to read a subset.

    Returns ``record_id``, ``record_type``, ``page_id`` (as a string), ``url``, ``date``,
    ``refers_to_record``, and the stored ``payload`` with its computed ``payload_bytes`` and
    ``payload_digest``. Large archives are split across tasks in byte ranges of a few MB.
    """
    range_id = floor(col("offset") / _READ_RANGE_BYTES)
    locations = index.select("archive", "offset", "length")
    partitioned = locations.repartition(
        task_count(index.sparkSession), "archive", range_id
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for ``read_records`` rows, resolving revisits to their responses.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, and for
    a revisit the page that it ``refers_to``. The last three are null if its response is missing.
    """
    records = materialize(records.drop("payload"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    record_cols = ["page_id", "url", "record_type"]
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.where(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    originals = originals.dropna(subset="refers_to_record").dropDuplicates(
        ["refers_to_record"]
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = join_by_group(
        revisits, originals, ["refers_to_record"], "record_id", "left"
    )
    return resolved.select(*record_cols, *payload_cols, "refers_to").unionByName(
        responses.select(*record_cols, *payload_cols), allowMissingColumns=True
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path. Spark leaves non-ASCII characters unescaped."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to the target path on success."""
    fs, path = _resolve_uri(uri)
    temp_path = join(dirname(path), f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_pages(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    archive = join(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz")
    compressor = zlib.compressobj(level, wbits=_GZIP)
    n_records = 0
    with _atomic_write(archive) as stream:
        for page in chain([first_page], pages):
            stream.write(compressor.compress(_format_page_record(*page, date)))
            n_records += 1
        stream.write(compressor.flush())
    yield pa.record_batch([[archive], [n_records]], _WRITE_RESULT_SCHEMA)


def _format_page_record(
    page_id: object,
    url: str | None,
    payload: bytes,
    content_hash: bytes,
    original_id: object,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: object) -> str:
        name = f"{url if target_page_id is None else target_page_id} {content_hash.hex()} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = None not in (page_id, original_id) and page_id != original_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _normalise_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for (source,) in _iter_rows(batches):
        # Append a hash of the path, as sources in different folders may share a file name.
        stem = basename(source).removesuffix(".gz").removesuffix(".warc")
        archive = join(
            folder, f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        )
        n_records, error = _normalise_file(source, archive, level)
        yield pa.record_batch(
            [[archive], [n_records], [source], [error]], _NORMALISE_RESULT_SCHEMA
        )


def _normalise_file(source: str, archive: str, level: int) -> tuple[int, str | None]:
    fs, path = _resolve_uri(source)
    n_records = offset = 0
    # The index is committed last, so its presence guarantees that the archive is complete.
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
        _atomic_write(archive + INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        try:
            while record := read_record(decompressed):
                member = zlib.compress(record.to_bytes(), level, _GZIP)
                archive_file.write(member)
                index_file.write(_index_line(record, offset, len(member)))
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, str(error)
    return n_records, None


def _index_line(record: Record, offset: int, length: int) -> bytes:
    entry = {
        "offset": offset,
        "length": length,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for archive, locations in groupby(_iter_rows(batches), itemgetter(0)):
        fs, path = _resolve_uri(archive)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            for _, offset, length in locations:
                stream.seek(offset)
                decompressed = zlib.decompress(stream.read(length), _GZIP)
                rows.append(_record_to_row(read_record(io.BytesIO(decompressed))))
                n_bytes += len(decompressed)
                if n_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    payload = record.payload()
    return {
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "page_id": record.fields.get("warc-page-id"),
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "payload": payload,
    }
