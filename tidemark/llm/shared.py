"""Helpers that several operators use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import checkpoint_root

#: A word: a run of characters other than the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and return the written table.

    Later steps read the files instead of computing ``df`` again, also after an executor
    is lost, and Spark plans their joins with the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tidemark/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into small ones, so that a worker holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(seed: int | Column, *columns: Column) -> Column:
    """A number in [0, 1) that depends on ``seed`` and the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *columns), 11) * F.lit(2.0**-53)
