"""Intermediate tables in the shared folder, and compact binary columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.session import shared_dir


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps reread files that every executor sees, so neither a lost
    executor nor a second use repeats the work.  Each call has a folder of
    its own; the folders can be emptied when no job runs.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{shared_dir(spark)}/tabwright-llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Write ``df`` to the shared folder for the length of a ``with`` block.

    Its shuffle files go once it is written, and the table when the block ends,
    so a chain of large steps needs room for two of them at a time.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = new_folder(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values if isinstance(values, bytes) else values.tobytes())


def unpack(blob: bytes, dtype=None):
    raw = zstandard.ZstdDecompressor().decompress(blob)
    return raw if dtype is None else np.frombuffer(raw, dtype)


def widened(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` followed by new columns, given as name=type."""
    return StructType([*df.schema.fields, *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in types.items())).fields])
