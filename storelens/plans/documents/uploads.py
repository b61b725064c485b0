"""Select the latest version of each uploaded file and copy it to the volume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, regexp_extract

from storelens.operators.frames import materialize
from storelens.operators.latest import latest_per_key
from storelens.sources import volume
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

PDF_SUFFIX = ".pdf"
VOLUME = "pdf_files"

# Ordering columns for uploads with the same file name; the highest values identify the latest upload.
UPLOAD_ORDER = ("modified_at", "upload_id")

_MAX_BROADCAST_IDS = 2_000_000


def get_latest_pdfs(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name ending in '.pdf', even if it is corrupt and an older one is valid."""
    return latest_per_key(
        uploads.filter(col("file_name").endswith(PDF_SUFFIX)),
        ["file_name"],
        UPLOAD_ORDER,
    )


def get_latest_pdfs_by_metadata(uploads: DataFrame) -> DataFrame:
    """Like ``get_latest_pdfs``, but deduplicate on metadata alone to avoid shuffling file contents.

    Expects one row per upload. Contents are shuffled only if there are too many superseded upload IDs to broadcast.
    """
    pdfs = uploads.filter(col("file_name").endswith(PDF_SUFFIX))
    versions = pdfs.select("file_name", *UPLOAD_ORDER)
    superseded_ids = materialize(
        versions.select("upload_id").join(
            get_latest_pdfs(versions), "upload_id", "left_anti"
        )
    )
    can_broadcast = superseded_ids.count() <= _MAX_BROADCAST_IDS
    return pdfs.join(
        broadcast(superseded_ids) if can_broadcast else superseded_ids,
        "upload_id",
        "left_anti",
    )


def copy_pdfs_to_volume(workspace: Workspace, uploads: DataFrame) -> DataFrame:
    """Copy the latest PDF uploads to the workspace's volume, then read back and return all PDFs in the volume."""
    folder = workspace.path(VOLUME)
    log.info(
        "Copied %d files to %s",
        volume.write_files(get_latest_pdfs_by_metadata(uploads), folder),
        folder,
    )
    return volume.read_files(workspace.spark, folder, f"*{PDF_SUFFIX}")


def ingest_folder(workspace: Workspace, folder: str, pattern: str = "*") -> DataFrame:
    """Load a folder's matching files as the workspace's ``doc_files`` table, which the document jobs read."""
    files = volume.read_files(workspace.spark, folder, pattern)
    uploads = files.selectExpr(
        "xxhash64(file_name, modified_at) AS upload_id",
        "file_name",
        "modified_at",
        "content",
    )
    return workspace.replace(
        "doc_files", uploads, "One row per uploaded file, with its bytes."
    )


def upload_pdf_files(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Copy the PDF files to the volume, and list each stored file with a checksum of the bytes read back."""
    files = copy_pdfs_to_volume(
        workspace or Workspace.scratch(spark), read_table(spark, source, "doc_files")
    )
    return files.selectExpr("file_name", "size_bytes", "sha2(content, 256) AS sha256")


def file_listing_by_extension(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate file counts and sizes by extension, using the latest version of each file."""
    sizes = read_table(spark, source, "doc_files").selectExpr(
        "file_name", *UPLOAD_ORDER, "bigint(length(content)) AS size_bytes"
    )
    return (
        latest_per_key(sizes, ["file_name"], UPLOAD_ORDER)
        .groupBy(regexp_extract("file_name", r"\.([^.]*)\z", 1).alias("extension"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            expr("count_if(size_bytes = 0) AS empty_files"),
        )
    )
