"""Bounding the memory of Python workers that handle whole texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts that a Python worker is handed and works on together; they may be long.
TEXTS_AT_ONCE = 256


SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let the session pass TEXTS_AT_ONCE rows at a time to Python from now on, also in results that are computed later."""
    spark.conf.set(SETTING, str(TEXTS_AT_ONCE))


@contextmanager
def few_texts_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs run within it pass TEXTS_AT_ONCE rows at a time between Spark and Python, which bounds the memory of both."""
    before = spark.conf.get(SETTING)
    hand_over_few_texts(spark)
    try:
        yield
    finally:
        spark.conf.set(SETTING, before)


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps idle workers for later tasks, beside which other workers and the
    JVM need the room.  Where the C library can't trim its heap, only Arrow's is.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
