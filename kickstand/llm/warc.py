"""Write, index and read web archives (WARC 1.1, ISO 28500).

An archive compressed as a single gzip stream is not splittable. `normalise_archives` decompresses it once, writes
each record as a separate gzip member, and stores the member offsets in a sidecar index. This allows parallel reads
and random access to individual records.

Tasks stream files through PyArrow, so the folders must be on a file system accessible to PyArrow on all executors.
Each file is written to a hidden temporary path and then renamed, which makes task retries idempotent.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.llm.batches import SLICE_BYTES, as_bytes, ship_package
from kickstand.llm.corpus import deduplicate_by_id, materialize
from kickstand.operators.frames import create_small_df, shuffle_partitions
from kickstand.operators.salting import lookup_join
from kickstand.sources.files import StoragePath

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = """
    record_type string, record_id string, refers_to string, url string, date string,
    payload binary, payload_bytes bigint, payload_digest string, is_intact boolean
"""
COMPRESSION_LEVEL = 3
# Adjacent records are read together, in chunks of this many compressed bytes.
CHUNK_BYTES = 4 << 20
# Longer headers are treated as corrupt, so that a non-WARC file cannot exhaust memory.
MAX_HEADER_BYTES = 16 << 20

# The standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """An archive contains a malformed or truncated record."""


def write_archives(
    pages: DataFrame, folder: str, crawled_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder. Return the `records` count per `archive`.

    Each partition is written as a single gzip stream to minimise size. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest id is the response and the others are revisits.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Rows without an id are dropped, and
    duplicate ids keep the greatest `html`. Empty input produces no archives. Other columns are ignored.
    """
    _make_folder(pages.sparkSession, folder)
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html").fillna("", ["html"]), "page_id", "html"
    )
    large_pages = pages.where(F.octet_length("html") >= min_revisit_bytes)
    digests = materialize(
        large_pages.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, materialize(digest_groups.where(F.col("copies") > 1)), "digest"
    )
    revisits = materialize(
        duplicates.where(F.col("page_id") != F.col("original")).select(
            "page_id", "original"
        )
    )
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        count = 0
        with (
            _open_atomic_writer(f"{folder}/{name}") as file,
            gzip.GzipFile("", "wb", COMPRESSION_LEVEL, file, 0) as archive,
        ):
            for batch in chain([first_batch], batches):
                page_ids, original_ids = (
                    batch["page_id"].to_pylist(),
                    batch["original"].to_pylist(),
                )
                for page in zip(
                    page_ids,
                    original_ids,
                    as_bytes(batch["url"]),
                    as_bytes(batch["html"]),
                    strict=True,
                ):
                    archive.write(_build_page_record(*page, date))
                count += len(batch)
        yield pa.record_batch({"archive": [name], "records": [count]})

    return materialize(
        pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "archive string, records bigint"
        )
    )


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite each gzipped archive in `source` to a new folder, one gzip member per record, with a sidecar index.

    Records are preserved byte for byte, regardless of the source's member boundaries. A task buffers one compressed
    record at a time. Returns each `archive`, its `records` count, and any corruption error that stopped it (`damage`).
    Records before the corruption are kept. An empty source produces no rows.
    """
    archive_names = [
        (name,)
        for name in StoragePath(spark, source).entries()
        if name.endswith(ARCHIVE_SUFFIX)
    ]
    _make_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            count, error = _normalise_archive(source, folder, name)
            yield pa.record_batch(
                {
                    "archive": [name],
                    "records": [count],
                    "damage": pa.array([error], pa.string()),
                }
            )

    archives = create_small_df(
        spark, archive_names, "archive string"
    ).repartitionByRange(max(len(archive_names), 1), "archive")
    return materialize(
        archives.mapInArrow(
            normalise_partition, "archive string, records bigint, damage string"
        )
    )


def require_no_corruption(report: DataFrame) -> None:
    """Raise `CorruptArchiveError` if the report from `normalise_archives` lists any corrupt archives."""
    corrupt_archives = report.where(F.col("damage").isNotNull())
    if first := corrupt_archives.orderBy("archive").first():
        raise CorruptArchiveError(
            f"{first.archive}: {first.damage} (damaged archives: {corrupt_archives.count()})"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, using `INDEX_SCHEMA`."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given `read_index` rows, using `RECORD_SCHEMA`.

    The payload is the content block without any HTTP header, and its digest is base32-encoded SHA-1. A revisit has a
    null payload but reports the size and digest of the original. `is_intact` is false if a payload does not match the
    SHA-1 digest declared in its record.
    """
    ship_package(index.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, archive_entries in groupby(entries, itemgetter("archive")):
            fs, path = _resolve_filesystem(f"{folder}/{name}")
            with fs.open_input_file(path) as archive:
                rows, batch_bytes = [], 0
                for entry in archive_entries:
                    if batch_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
                    record = zlib.decompress(
                        archive.read_at(entry["length"], entry["offset"]), _GZIP_FORMAT
                    )
                    rows.append(_parse_record(record))
                    batch_bytes += len(record)
                yield pa.RecordBatch.from_pylist(rows, schema)

    chunk_id = F.floor(F.col("offset") / CHUNK_BYTES)
    entries = index.select("archive", "offset", "length")
    partitioned = entries.repartition(
        shuffle_partitions(index.sparkSession), "archive", chunk_id
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_resolved_records(index: DataFrame, folder: str) -> DataFrame:
    """Read records as in `read_records`, resolving each revisit to the payload of its original record.

    Originals are re-read through the index, so no other payloads are shuffled. If the original is missing from
    `index` or has a different digest, the revisit keeps its null payload and `is_intact` is false.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialize(read_records(index.where(is_revisit), folder))
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    first_entry = F.min(F.struct("archive", "offset", "length")).alias("entry")
    entries = (
        index.where(~is_revisit)
        .join(referenced_ids, "record_id")
        .groupBy("record_id")
        .agg(first_entry)
    )
    content = F.struct("payload", "payload_digest").alias("original")
    originals = read_records(entries.select("entry.*"), folder).select(
        F.col("record_id").alias("refers_to"), content
    )

    original_digest = F.col("original.payload_digest")
    digest_matches = original_digest.isNotNull() & (
        F.coalesce("payload_digest", original_digest) == original_digest
    )
    resolved = lookup_join(
        revisits, materialize(originals), "refers_to", "left"
    ).withColumns(
        {
            "payload": F.when(digest_matches, F.col("original.payload")),
            "is_intact": digest_matches,
        }
    )
    return read_records(index.where(~is_revisit), folder).unionByName(
        resolved.drop("original")
    )


def page_id_of(record_id: str) -> Column:
    """Extract the page id from a record id generated by `write_archives`. Return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:.*:(-?\d+)>$", 1).try_cast("bigint")


def _build_page_record(
    page_id: int, original_id: int | None, url: bytes, payload: bytes, date: str
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _BLANK_LINE + (payload if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{date}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{date}:{original_id}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _normalise_archive(source: str, folder: str, name: str) -> tuple[int, str | None]:
    fs, path = _resolve_filesystem(f"{source}/{name}")
    count = offset = 0
    # The index is renamed last, so it never references a missing archive.
    with (
        fs.open_input_stream(path, compression=None) as compressed,
        _open_atomic_writer(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        _open_atomic_writer(f"{folder}/{name}") as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(gzip.GzipFile(fileobj=compressed)):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                count, offset = count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return count, str(error)
    return count, None


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed archive, yield its header fields and the record as a gzip member."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, SLICE_BYTES))):
                raise CorruptArchiveError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(header)):
        if not header and line.isspace():
            continue
        header += line
        if not header.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with WARC/")
        if line in (b"\r\n", b"\n"):
            return bytes(header)
    if header:
        raise CorruptArchiveError("a header does not end")
    return b""


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_record(record: bytes) -> dict:
    header = _read_header(io.BytesIO(record))
    fields = _parse_header_fields(header)
    http_header = b""
    payload = record[len(header) : -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    if fields.get("warc-type") == "revisit":
        declared_length = _parse_header_fields(http_header).get("content-length", "")
        payload = None
        size = int(declared_length) if declared_length.isdecimal() else None
        digest = declared_digest
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "is_intact": declared_digest in (None, digest),
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_folder(spark: SparkSession, folder: str) -> None:
    ship_package(spark)
    target = StoragePath(spark, folder)
    if target.entries():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if urlsplit(location).scheme:
        return FileSystem.from_uri(quote(location, safe="/:@"))
    return LocalFileSystem(), location


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
