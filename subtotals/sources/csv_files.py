"""Reading invoice and tier CSV files from a folder.

Each file is read whole (one row per file, like ``csv_extracts``), so the records can be
parsed with the library's own rules (``sources.csv_text``): any line ending, header bound by
name, bad records quarantined instead of failing the job. One file must fit in a task's
memory; ``sources.large_csv`` gives the same rows for larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_extracts(raw: DataFrame, kind: str) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(file_path).alias("extract_id"),
        F.lit(kind).alias("kind"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def read_csv_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Files under ``path`` as rows of (extract_id, kind, file_name, received_at, body).

    ``extract_id`` is a 64-bit hash of the file's full path, ``received_at`` its
    modification time.
    """
    return _as_extracts(spark.read.text(path, wholetext=True), kind)


def stream_csv_files(spark: SparkSession, path: str, kind: str, files_per_batch: int = 100) -> DataFrame:
    """Files arriving in the folder ``path`` as a stream of whole-file rows.

    The rows have the shape of ``read_csv_files`` and feed
    ``streaming.csv_ingest.start_csv_ingest``. The file source lists each new file
    once and records it in the query's checkpoint, so a restarted query does not
    read a file twice; at most ``files_per_batch`` files go into one micro-batch.
    """
    raw = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path, wholetext=True)
    return _as_extracts(raw, kind)
