"""Zipped CSV archives: list each archive's members and read the first
member, in parallel across archives.

Archives are read with Spark's ``binaryFile`` source (one row per archive,
at most 2 GB each); each task opens its archives in memory and parses the
first member with a CSV reader, yielding Arrow batches of rows.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path`` and ``content`` of every archive whose path matches ``pattern``."""
    return spark.read.format("binaryFile").load(pattern).select("path", "content")


def scan_zip_csv(archives: DataFrame, columns: dict[str, str], chunk_rows: int = 50_000) -> DataFrame:
    """Rows of the first CSV member of every archive.

    ``archives`` has ``path`` and ``content``, from :func:`archive_files` or a table.
    ``columns`` maps output column names to the CSV header names of the
    member (matched by name), all read as text; ``archive``, ``members``
    (the archive's member names, in stored order) and ``member`` are added.
    """
    out_names = list(columns)
    header_names = [columns[c] for c in out_names]
    schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("members", T.ArrayType(T.StringType())),
         T.StructField("member", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in out_names]
    )

    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    members = z.namelist()
                    if not members:
                        continue
                    first = members[0]
                    with z.open(first) as fh:
                        reader = pd.read_csv(fh, dtype=str, keep_default_na=False, na_values=[""], chunksize=chunk_rows)
                        for chunk in reader:
                            part = pd.DataFrame({c: chunk[h] if h in chunk.columns else None
                                                 for c, h in zip(out_names, header_names)})
                            part.insert(0, "member", first)
                            part.insert(0, "members", [members] * len(part))
                            part.insert(0, "archive", path)
                            yield part

    return archives.select("path", "content").mapInPandas(read, schema)


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns read from archives (unreadable values become null)."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
