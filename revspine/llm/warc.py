"""Read and write sharded WARC archives with byte-for-byte reproducible output.

Pages are range-partitioned and sorted by ID into shards of roughly equal payload size. Range bounds
come from a hash-based sample of IDs, because Spark's own sampling varies between runs. One task writes
each shard, compressing records individually and rolling over to a new file at a compressed size limit.

Each file is written under a temporary name and renamed once complete. The archive is committed only
when the manifest listing all files has been written, and readers use only the manifest, so output left
by failed or retried tasks is never read. Payloads are shuffled once.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revspine import filesystem
from revspine.llm import warc_format
from revspine.llm.arrays import rebatch_by_size
from revspine.llm.corpus import text_bytes, sanitize_utf8
from revspine.operators.joins import skew_join
from revspine.sinks.tables import VersionedFolder
from revspine.workspace import Scratch

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)

# Small archives use smaller shards to maintain parallelism. Very large archives use larger shards,
# which caps the sample at about one million IDs.
_MIN_SHARDS, _MAX_SHARDS = 16, 1 << 15
_SAMPLES_PER_SHARD = 32

_HEADER_BYTES = 600
_CHUNK_BYTES = 4 << 20


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    shard_bytes: int = 4 << 30,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a new archive to a versioned subfolder of ``folder`` and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record and the rest become revisit records. Null payloads are treated as empty, and missing URLs
    default to ``urn:page:<id>``. Rows with a null ID are dropped, and rows with the same ID and payload are
    written once. Empty input produces an archive with no files. Naive datetimes are treated as UTC.

    Each shard holds about ``shard_bytes`` before compression, provided that results in 16 to 32,768 shards. A
    file exceeds ``file_bytes`` only if it holds a single oversized page. Executors access ``folder`` through
    PyArrow, so it can be on a shared mount, HDFS, S3 or GCS.
    """
    spark = pages_df.sparkSession
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    records_df = (
        pages_df.select(
            F.col(id_column).cast("long"),
            sanitize_utf8(url_column),
            text_bytes(payload_column),
        )
        .toDF("page_id", "url", "payload")
        .where(F.col("page_id").isNotNull())
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
    )

    def write_archive(path: str) -> None:
        with Scratch(spark, "warc") as scratch:
            metadata_df = scratch.store(
                records_df.withColumn("size", F.length("payload")).drop("payload")
            )
            sorted_df = _range_partition_and_sort(
                records_df,
                _find_revisits(metadata_df, min_revisit_bytes),
                _sample_range_bounds(metadata_df, shard_bytes),
            )
            writer = partial(
                _write_shards,
                folder=filesystem.qualify_path(spark, path),
                date=date,
                file_bytes=file_bytes,
            )
            manifest_df = scratch.store(
                sorted_df.mapInArrow(writer, from_arrow_schema(_MANIFEST_SCHEMA))
            )
            manifest_df.coalesce(1).sortWithinPartitions("file").write.json(
                f"{path}/manifest"
            )

    archives = VersionedFolder(spark, folder)
    archives.save(write_archive)
    return _read_manifest(spark, archives.latest().path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from the latest committed archive in ``folder``. Each task streams one file at a time.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page ID), ``payload`` (null
    for revisits), ``payload_bytes``, ``payload_digest`` (Base32 SHA-1) and ``file``. Reading fails if a record
    does not match its digest or a file's page count differs from the manifest.
    """
    path = VersionedFolder(spark, folder).latest().path
    manifest_df = _read_manifest(spark, path)
    reader = partial(_read_files, folder=filesystem.qualify_path(spark, path))
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        reader, from_arrow_schema(_PAGES_SCHEMA)
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{path}/manifest", mode="FAILFAST"
    )


def _find_revisits(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``content`` and ``original`` for pages that duplicate the payload of a lower page ID."""
    eligible_df = metadata_df.where(F.col("size") >= min_bytes)
    originals_df = eligible_df.groupBy("content").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates_df = skew_join(
        eligible_df.select("page_id", "content"),
        originals_df.where(F.col("n") > 1),
        ["content"],
        "inner",
    )
    return duplicates_df.where(F.col("page_id") != F.col("original.page_id")).drop("n")


def _sample_range_bounds(metadata_df: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the starting ID of each shard after the first, sampling pages with probability proportional to size."""
    record_bytes = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(record_bytes)).first()[0] or 0
    sample_interval = (
        max(min(shard_bytes, total_bytes // _MIN_SHARDS), total_bytes // _MAX_SHARDS)
        // _SAMPLES_PER_SHARD
        + 1
    )
    sample_df = metadata_df.where(
        F.pmod(F.xxhash64("page_id"), F.lit(sample_interval)) < record_bytes
    )
    sample_table = (
        sample_df.groupBy("page_id")
        .agg(F.sum(F.greatest(record_bytes, F.lit(sample_interval))).alias("weight"))
        .toArrow()
    )
    page_ids, weights = (
        column.to_numpy() for column in sample_table.sort_by("page_id").columns
    )
    shard_ids = (np.cumsum(weights) - weights) // (sample_interval * _SAMPLES_PER_SHARD)
    return page_ids[1:][np.diff(shard_ids) > 0]


def _range_partition_and_sort(
    records_df: DataFrame, revisits_df: DataFrame, bounds: np.ndarray
) -> DataFrame:
    """Create one partition per shard, sorted by ID. Revisits are merged in the same shuffle to avoid a join."""
    sharded_df = records_df.unionByName(
        revisits_df, allowMissingColumns=True
    ).withColumn("shard", _shard_for_id("page_id", bounds))
    key_columns = "shard", "page_id", "content"
    merge_aggs = (F.min(name).alias(name) for name in ("url", "payload", "original"))
    return (
        sharded_df.repartitionById(len(bounds) + 1, "shard")
        .groupBy(*key_columns)
        .agg(*merge_aggs)
        .sortWithinPartitions(*key_columns)
    )


def _shard_for_id(id_column: str, bounds: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def find_shard(ids: pa.Array) -> pa.Array:
        return pa.array(bounds.searchsorted(ids.to_numpy(), side="right"), pa.int32())

    return find_shard(id_column)


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in rebatch_by_size(batches, "payload", _CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    for shard_id, pages in groupby(rows, itemgetter("shard")):
        fields = map(itemgetter("page_id", "url", "payload", "original"), pages)
        members = (
            (page_id, _gzip_record(warc_format.build_page_record(page_id, *rest, date)))
            for page_id, *rest in fields
        )
        yield pa.RecordBatch.from_pylist(
            list(_write_files(members, folder, shard_id, date, file_bytes)),
            _MANIFEST_SCHEMA,
        )


def _write_files(
    members: Iterator[tuple[int, bytes]],
    folder: str,
    shard_id: int,
    date: str,
    file_bytes: int,
) -> Iterator[dict]:
    """Write a shard's gzip members, rolling over at ``file_bytes``, and yield a manifest entry for each file."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    file_index, (page_id, member) = 0, next(members)
    while member:
        file_name = f"shard-{shard_id:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = _gzip_record(warc_format.build_warcinfo_record(file_name, date))
        entry = {
            "file": file_name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while member and (
                not entry["records"] or entry["bytes"] + len(member) <= file_bytes
            ):
                file.write(member)
                digest.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                page_id, member = next(members, (None, b""))
        fs.move(temp_path, f"{path}/{file_name}")
        file_index += 1
        yield {**entry, "sha256": digest.hexdigest()}


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffered_bytes, page_count = [], 0, 0
        with fs.open_input_stream(f"{path}/{entry['file']}", compression=None) as file:
            for page_count, page in enumerate(
                warc_format.read_pages(gzip.GzipFile(fileobj=file)), start=1
            ):
                buffer.append({**page, "file": entry["file"]})
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if page_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {page_count} pages, but the manifest lists {entry['records']}."
            )
        yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)


def _gzip_record(record: bytes) -> bytes:
    """Compress a record into a single gzip member with no timestamp."""
    compressor = zlib.compressobj(wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which is unescaped and may use s3a or s3n."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))
