"""Utilities for listing files and reading and writing small documents on any file system that Spark supports.

PySpark has no file system API of its own, so this module wraps Hadoop's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def read_binary_files(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively read data files as rows of ``path``, ``modificationTime``, ``length`` and ``content``.

    Marker and checksum files are skipped, and a file is opened only if ``content`` is used.
    """
    return spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a manifest or a report, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (first_path, second_path))
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"
        for fs, hadoop_path in resolved
    )
    return inner.startswith(outer)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/breachlake-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` that is deleted when the context exits."""
    path = create_temp_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class ManagedFiles:
    """Tracks the files and directories created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, *paths: str) -> None:
        """Register paths that this run is about to write, ignoring any that already exist."""
        self._paths.update(path for path in paths if not exists(self._spark, path))

    def remove(self, *paths: str) -> None:
        """Delete the paths in order. Do nothing unless all of them were registered with ``claim``."""
        if self._paths.issuperset(paths):
            for path in paths:
                fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
                fs.delete(hadoop_path, True)
                self._paths.remove(path)


def parquet_fields(spark: SparkSession, file_uri: str) -> dict[str, str]:
    """Map each top-level field of a Parquet file to its logical type, such as 'TIMESTAMP(NANOS,true)'."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(file_uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, _get_hadoop_conf(spark)
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {
            field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
        }


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark.sparkContext._jsc.hadoopConfiguration()


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path
