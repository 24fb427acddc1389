"""MD5 checksums for files of any size, streamed on the executors through Spark's file readers.

Spark's binary reader loads a whole file into memory and rejects files over 2 GB. The text reader
returns the bytes between separators unchanged, so it is used here to read files in chunks.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.session import settings_applied
from varve.sources.filesystem import escape_glob

# Every page of a Parquet file begins with this byte, so no chunk is longer than a page.
SEPARATOR = "\x15"
FILES_PER_TASK = 256
# The text reader would try to decompress files with these suffixes, so each is read as one chunk.
_CODEC_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")
_PLANNING_LOCK = threading.Lock()


def compute_file_checksums(
    spark: SparkSession, file_sizes: Mapping[str, int]
) -> DataFrame:
    """Return ``path`` and ``file_md5`` for a non-empty mapping of absolute paths to file sizes.

    The query is already planned so that no file is split across tasks. Collect the result without
    further transformations.
    """
    plain_paths, codec_suffix_paths = [], []
    for path in file_sizes:
        (
            codec_suffix_paths
            if path.lower().endswith(_CODEC_SUFFIXES)
            else plain_paths
        ).append(escape_glob(path))
    scans = ((_read_file_chunks, plain_paths), (_read_whole_files, codec_suffix_paths))
    chunks_df = union_all(scan(spark, paths) for scan, paths in scans if paths)
    checksums_df = chunks_df.mapInArrow(_make_hasher(), "path string, file_md5 string")

    max_file_size = max(1, *file_sizes.values())
    no_split_settings = {
        "spark.sql.files.openCostInBytes": max_file_size,
        "spark.sql.files.maxPartitionBytes": max_file_size * FILES_PER_TASK,
    }
    with _PLANNING_LOCK, settings_applied(spark, no_split_settings):
        checksums_df.rdd.getNumPartitions()
    return checksums_df


def _read_file_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines_df = spark.read.text(paths, lineSep=SEPARATOR, recursiveFileLookup=True)
    chunk = F.concat(F.col("value").cast("binary"), F.lit(SEPARATOR.encode()))
    return lines_df.select(*_FILE_METADATA_COLUMNS, chunk.alias("content"))


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(*_FILE_METADATA_COLUMNS, "content")


def _make_hasher():
    """Return the ``mapInArrow`` function that hashes each file's chunks.

    A nested function is pickled by value, so executors do not need this package installed.
    """

    def hash_files(batches):
        import hashlib
        from urllib.parse import unquote

        import pyarrow as pa
        import pyarrow.compute as pc

        digests, remaining_bytes = {}, {}
        for paths, sizes, chunks in (batch.columns for batch in batches):
            offsets = [0, *pc.run_end_encode(paths).run_ends.to_pylist()]
            chunks_by_file = pa.ListArray.from_arrays(offsets, chunks.cast(pa.binary()))
            for offset, content in zip(
                offsets, pc.binary_join(chunks_by_file, b"").to_pylist()
            ):
                path = unquote(paths[offset].as_py())
                expected_bytes = remaining_bytes.get(path, sizes[offset].as_py())
                digest = digests.setdefault(path, hashlib.md5(usedforsecurity=False))
                # The separator appended to the last chunk might not be part of the file.
                digest.update(content[:expected_bytes])
                remaining_bytes[path] = max(expected_bytes - len(content), 0)
        for path, digest in digests.items():
            if remaining_bytes[path]:
                raise OSError(
                    f"{remaining_bytes[path]} bytes of {path} did not reach its checksum"
                )
            yield pa.record_batch({"path": [path], "file_md5": [digest.hexdigest()]})

    return hash_files
