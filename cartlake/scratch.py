"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from cartlake.sources import files

_SCOPE_FOLDER = "spark.cartlake.scratchScope"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the active scratch scope or the scratch root."""
    folder = parent or spark.conf.get(_SCOPE_FOLDER, "") or get_scratch_root(spark)
    return f"{folder}/cartlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed only once.

    Unlike a checkpoint, this supports column pruning and gives the optimizer accurate size statistics.
    """
    path = new_path(rows.sparkSession, folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and also return the Spark SQL ``aggregates`` observed during the write."""
    observation = Observation()
    metric_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    materialized_df = materialize(rows.observe(observation, *metric_exprs), folder)
    return materialized_df, Row(**observation.get)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a folder for an iterative job's intermediate tables and delete it on exit."""
    folder = new_path(spark)
    filesystem, hadoop_path = files.resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the session's intermediate tables to one ``temporary_folder``. Results must be consumed before exit."""
    previous_folder = spark.conf.get(_SCOPE_FOLDER, "")
    with temporary_folder(spark) as folder:
        spark.conf.set(_SCOPE_FOLDER, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_FOLDER, previous_folder)
