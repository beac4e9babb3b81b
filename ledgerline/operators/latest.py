"""Keep the latest record per key.

Applying keyed batches one after another, where a matched key takes all of
the newer record's values, leaves each key with its latest record.  That is
an associative "last writer wins" reduction, so it is computed as one
aggregation with ``max`` over a struct led by the ordering columns.  ``max``
combines map-side, so a key holding a large share of the rows costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str],
                   batch: str | None = None, null_keys_apart: bool = False) -> DataFrame:
    """One row per non-NULL ``key`` with the ``values`` of its greatest ``order_by`` row.

    ``order_by`` columns must be non-NULL.  When ``batch`` is given, the
    output also says whether more than one batch wrote the key
    (``rewritten``), which decides the update stamp of a merged row.  With
    ``null_keys_apart`` every record with a NULL key is kept as a row of its
    own (a NULL key never matches another record); ``order_by`` must then
    identify a record.
    """
    record = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"v_{c}") for c in values])
    aggs = [F.max(record).alias("_latest")]
    if batch is not None:
        aggs.append((F.min(batch) != F.max(batch)).alias("rewritten"))
    if null_keys_apart:
        apart = F.when(F.col(key).isNull(), F.struct(*[F.col(c) for c in order_by])).alias("_apart")
        grouped = df.groupBy(F.col(key), apart).agg(*aggs)
    else:
        grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.v_{c}").alias(c) for c in values if c != key]
    cols += [F.col(f"_latest.{c}").alias(f"latest_{c}") for c in order_by]
    if batch is not None:
        cols.append(F.col("rewritten"))
    return grouped.select(*cols)
