"""Row-level quality rules: flag, accept and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

GOOD, BAD = "good", "bad"


def email_rule(email: Column) -> Column:
    """An e-mail passes when it contains ``@`` anywhere; NULL fails."""
    return F.coalesce(email.contains("@"), F.lit(False))


def flag_quality(df: DataFrame, passes: Column, flag: str = "data_quality") -> DataFrame:
    """Add ``good``/``bad`` according to a rule; a NULL outcome is bad."""
    return df.withColumn(flag, F.when(F.coalesce(passes, F.lit(False)), F.lit(GOOD)).otherwise(F.lit(BAD)))


def accepted(df: DataFrame, flag: str = "data_quality") -> DataFrame:
    """Rows that passed, without the flag."""
    return df.where(F.col(flag) == GOOD).drop(flag)


def quarantined(df: DataFrame, rule_name: str, flag: str = "data_quality") -> DataFrame:
    """Rows that failed, tagged with the rule they broke."""
    return df.where(F.col(flag) == BAD).withColumn("quality_violation", F.lit(rule_name))


class ColumnNameClash(ValueError):
    """Two column names normalize to the same identifier."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized identifier; raise when two names collide."""
    from ledgerline.functions.columns import normalized_column_name

    names = [normalized_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ColumnNameClash(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)
