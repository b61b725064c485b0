"""File I/O for volumes: shared directories that Spark tasks write, list and read in parallel.

Spark has no writer for named files, and its ``binaryFile`` reader skips empty files and names that
start with a dot or an underscore. A volume must account for every upload, so tasks use Arrow file
systems (local or mounted directories, HDFS, S3, GCS, Azure) instead. Files are sharded into
subdirectories by a hash of their name, because listing a single directory is sequential.

External programs may write any number of files directly to the volume root, so its listing is paginated.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.folders import files_in, qualify_path, get_checkpoint_dir
from storelens.operators.frames import materialize, create_local_df
from storelens.session import compute_task_count

_LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp"
_SHARDED_LISTING_SCHEMA = f"{_LISTING_SCHEMA}, shelf bigint"
_LISTING_BATCH_SIZE = 10_000
_BYTES_PER_BATCH = 32 * 2**20
_BYTES_PER_TASK = 2**30
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 2**17
_STAGING_NAME = "_unfinished"
NUM_SHARDS = 1024
# Sentinel shard ID for the volume root, where external programs write their files.
_NO_SHARD = -1


def write_files(files_df: DataFrame, volume_path: str) -> int:
    """Write each row's ``content`` to its ``file_name``, overwriting any existing file, and return the file count.

    Each file is staged and renamed once complete, so failed or duplicate task attempts leave no truncated files.
    """
    uri = _to_arrow_uri(files_df.sparkSession, volume_path)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(f"{root}/{_STAGING_NAME}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        staging_path = f"{root}/{_STAGING_NAME}/{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"Not a file name: {name!r}")
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                shard_path = _get_shard_path(
                    root, zlib.crc32(name.encode()) % NUM_SHARDS
                )
                filesystem.create_dir(shard_path)
                filesystem.move(staging_path, f"{shard_path}/{name}")
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = files_df.select("file_name", "content").mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def list_files(spark: SparkSession, volume_path: str, pattern: str = "*") -> DataFrame:
    """List the name, size and modification time of files matching a case-sensitive glob, without opening them."""
    return _list_sharded_files(spark, volume_path, pattern).drop("shelf")


def read_files(spark: SparkSession, volume_path: str, pattern: str = "*") -> DataFrame:
    """Like ``list_files``, but also read each file's bytes into a ``content`` column.

    The listing is materialized eagerly, so retried tasks read the same files. It also determines the task count.
    Spark cannot estimate the size of the result, so write it to storage before using it in a join.
    """
    uri = _to_arrow_uri(spark, volume_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file in enumerate(
                batch.select(["shelf", "file_name"]).to_pylist(), start=1
            ):
                with filesystem.open_input_file(
                    f"{_get_shard_path(root, file['shelf'])}/{file['file_name']}"
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                    metadata = batch.slice(
                        end - len(contents), len(contents)
                    ).drop_columns("shelf")
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    listing_df = materialize(_list_sharded_files(spark, volume_path, pattern))
    cost_bytes = listing_df.selectExpr(
        f"coalesce(sum(size_bytes + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    num_tasks = compute_task_count(
        spark, cost_bytes, least=_BYTES_PER_BATCH, most=_BYTES_PER_TASK
    )
    return listing_df.repartition(num_tasks, "file_name").mapInArrow(
        read_partition, f"{_LISTING_SCHEMA}, content binary"
    )


def _list_sharded_files(
    spark: SparkSession, volume_path: str, pattern: str
) -> DataFrame:
    uri = _to_arrow_uri(spark, volume_path)
    is_mounted = uri.startswith("file:")

    def list_shard_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        matching_files = (
            {
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
                "shelf": shard_id,
            }
            for batch in batches
            for shard_id in batch["id"].to_pylist()
            for entry in _iter_shard_entries(filesystem, root, shard_id)
            if entry.is_file and fnmatchcase(entry.base_name, pattern)
        )
        for page in batched(matching_files, _LISTING_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(page)

    num_tasks = min(NUM_SHARDS, spark.sparkContext.defaultParallelism)
    listing_df = spark.range(
        _NO_SHARD if is_mounted else 0, NUM_SHARDS, numPartitions=num_tasks
    ).mapInArrow(list_shard_files, _SHARDED_LISTING_SCHEMA)
    return (
        listing_df
        if is_mounted
        else listing_df.union(_list_unsharded_files(spark, volume_path, pattern))
    )


def _iter_shard_entries(
    filesystem: fs.FileSystem, root: str, shard_id: int, page: int = _LISTING_BATCH_SIZE
) -> Iterator[fs.FileInfo]:
    """Yield the directory entries of a shard or of a mounted volume's root.

    Arrow cannot paginate a listing. That is acceptable for a shard, but the root is scanned lazily instead.
    """
    if shard_id != _NO_SHARD:
        yield from filesystem.get_file_info(
            fs.FileSelector(_get_shard_path(root, shard_id), allow_not_found=True)
        )
        return
    with os.scandir(root) as entries:
        for entry_batch in batched(entries, page):
            yield from filesystem.get_file_info([entry.path for entry in entry_batch])


def _list_unsharded_files(
    spark: SparkSession,
    volume_path: str,
    pattern: str,
    page: int = 10 * _LISTING_BATCH_SIZE,
) -> DataFrame:
    """List the files in a remote volume's root, writing each page to Parquet as it arrives.

    Uses the Hadoop client, which is the only one that supports pagination.
    """
    listing_path = f"{get_checkpoint_dir(spark)}/listing-{uuid.uuid4().hex}"
    matching_files = (
        (*file, _NO_SHARD)
        for file in files_in(spark, volume_path)
        if fnmatchcase(file[0], pattern)
    )
    for file_batch in chain([()], batched(matching_files, page)):
        create_local_df(spark, file_batch, _SHARDED_LISTING_SCHEMA).coalesce(
            1
        ).write.parquet(listing_path, "append")
    return spark.read.schema(_SHARDED_LISTING_SCHEMA).parquet(listing_path)


def _get_shard_path(root: str, shard_id: int) -> str:
    return root if shard_id == _NO_SHARD else f"{root}/shelf-{shard_id:04d}"


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
