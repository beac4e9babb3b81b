"""Keyed upsert of a dimension (slowly changing, type 1).

Semantics: rows found only in the target survive (there is no delete); a
matched row takes every source value, NULLs included, and is restamped even
when nothing changed; a NULL key never matches, so such source rows are
inserted as rows of their own; inserted rows keep their own stamps.

The new contents are computed with one full outer join.  Presence markers,
not ``coalesce``, decide which side a value comes from, so a NULL in the
source does overwrite a value in the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


class RepeatedKeyError(ValueError):
    """A merge source holds a key more than once."""


def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Reject a merge batch that still repeats a non-NULL key."""
    repeated = (source.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).limit(1).collect())
    if repeated:
        raise RepeatedKeyError(f"merge source repeats {key} = {repeated[0][0]}")


def upsert(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str], now: Column,
           created: str = "lh_created_date", updated: str = "lh_updated_date",
           preserve: Sequence[str] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``; returns the new contents.

    ``columns`` are the data columns (the key included).  A matched row gets
    ``created`` = ``updated`` = ``now``; columns named in ``preserve`` keep
    the target's value on a match.  Rows with a NULL key match nothing, so they
    bypass the join, which would send them all to one task.
    """
    unkeyed = (target.where(F.col(key).isNull()).select(*columns, created, updated)
               .unionByName(source.where(F.col(key).isNull()).select(*columns, created, updated)))
    target, source = target.where(F.col(key).isNotNull()), source.where(F.col(key).isNotNull())
    t = target.select(*columns, created, updated).withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*columns, created, updated).withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    matched = in_s & in_t

    def pick(c: str) -> Column:
        if c in preserve:
            return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    out = [pick(c) for c in columns]
    out.append(F.when(matched, now).when(in_s, F.col(f"s.{created}")).otherwise(F.col(f"t.{created}")).alias(created))
    out.append(F.when(matched, now).when(in_s, F.col(f"s.{updated}")).otherwise(F.col(f"t.{updated}")).alias(updated))
    return joined.select(*out).unionByName(unkeyed)
