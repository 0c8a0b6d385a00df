"""File system utilities that resolve each path using the session's Hadoop configuration."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

# By default, streaming file sources ignore files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"
ASCII_ENCODINGS = ("ANSI_X3.4-1968", "US-ASCII")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a folder under ``parent`` and delete it when the context exits."""
    path = make_temp_folder(spark, parent, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_status(spark, pattern)) > 0


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths matching a glob pattern."""
    return sorted(status.getPath().getName() for status in _glob_status(spark, pattern))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all matching paths, including hidden files, without running a Spark job."""
    fs, _ = _resolve_hadoop_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in _glob_status(spark, pattern)
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch a DataFrame's input file paths in one call, including zero-byte files that produce no rows."""
    joined_uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString(" ")
    return [
        unquote(uri.replace(":///", ":/", 1)) for uri in joined_uris.split(" ") if uri
    ]


def _scan_nonempty_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .drop("content")
    )


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether a visible, non-empty file exists at or below a path."""
    return exists(spark, path) and not _scan_nonempty_files(spark, path).isEmpty()


def get_visible_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of visible files at or below a path, without reading their contents."""
    return _scan_nonempty_files(spark, path).agg(F.sum("length")).first()[0] or 0


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file at or below a path is added, deleted or rewritten."""
    if not exists(spark, path):
        return f"{path} absent"
    count, digest = (
        _scan_nonempty_files(spark, path)
        .agg(F.count("*"), bit_xor(xxhash64("*")))
        .first()
    )
    return f"{path} {count} {digest}"


def require_decodable_names(spark: SparkSession, path: str) -> None:
    """Raise if a local folder has file names that the JVM cannot decode, since its listings silently skip them."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if (
        fs.getScheme() == "file"
        and spark._jvm.System.getProperty("sun.jnu.encoding") in ASCII_ENCODINGS
    ):
        for file in Path(hadoop_path.toUri().getPath()).rglob("*"):
            if not file.name.isascii():
                raise OSError(
                    f"Spark cannot see {file} in an ASCII locale; start it with LANG=C.UTF-8"
                )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or folder to its final path. Raise if the destination already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"Could not rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder under a parent. Only the owning instance can delete the folder or its contents."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self, child: str = "") -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)


class Journal:
    """An append-only log of numbered JSON files. Appends are atomic, and the latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._known = 0

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest number by exponential search from the cached one. Numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if exists(self.spark, self._path(self._known + step)):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known

    def entry(self, number: int, default: dict) -> dict:
        path = self._path(number)
        return (
            json.loads(read_text(self.spark, path))
            if exists(self.spark, path)
            else default
        )

    def latest(self, default: dict) -> dict:
        return self.entry(self._last_number(), default)

    def append(self, entry: dict, number: int | None = None) -> None:
        """Append an entry. If ``number`` is given, fail if another writer has already committed that number."""
        staging_path = f"{self.folder}/{uuid.uuid4().hex}.draft"
        write_text(self.spark, staging_path, json.dumps(entry))
        publish(self.spark, staging_path, self._path(number or self._last_number() + 1))
