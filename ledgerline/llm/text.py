"""Words of a text, and tables kept between the steps of an operator.

Both word rules lower-case only A-Z and treat the text as UTF-8 bytes, so the
bytes of all other characters pass through unchanged.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.session import scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT else 32 for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(_LETTERS).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but the six ASCII white-space characters; none for null."""
    return text.encode().lower().split() if text else []


def releasing(rows: Iterable) -> Iterator:
    """Pass on a task's rows, then give freed memory back to the system.

    Spark keeps Python workers for later tasks.  Without this, an idle worker goes on
    holding what its largest task once took, which the executor then lacks.
    """
    yield from rows
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.CDLL(None), "malloc_trim"):  # only in the GNU C library
        ctypes.CDLL(None).malloc_trim(0)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the written table.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The shuffle files behind the table are of no more use then, so Spark deletes
    them at once; else those of all steps would pile up on the executors' disks.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
