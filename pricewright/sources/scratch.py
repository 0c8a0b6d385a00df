"""Scratch storage in the cluster's shared folder, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
SCRATCH_LABEL = "pricewright-scratch"
Store = Callable[[DataFrame], DataFrame]


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="pricewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared folder."""
    return (
        output_dir
        or f"{resolve_shared_folder(spark)}/pricewright-output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that is deleted when the application exits."""
    return (
        files.make_temp_folder(spark, resolve_shared_folder(spark), SCRATCH_LABEL)
        + "/data"
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to truncate its lineage. Unlike a checkpoint, this allows pruning and pushdown."""
    return _stored(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with files.temporary_folder(
        spark, resolve_shared_folder(spark), SCRATCH_LABEL
    ) as folder:
        yield lambda rows: _stored(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
