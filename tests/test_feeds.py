"""Loads driven by the config: what a row leaves open is refused, and each feed stays in its own places."""

import os
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame
from ledgerline.plans.config import feed_outcomes
from ledgerline.sources.tables import Inputs


def test_outcomes(spark):
    rows = [  # key, source, bronze, silver, gold, active
        (1, "sales", "sb", "ss", "sg", True), (2, "old sales", "sb", "ss", "sg", False),
        (3, "customer", "cb", "cs", "cg", True), (4, "customer", "xb", "xs", "xg", True),
        (5, "weather", "wb", None, "wg", True), (6, "targets", "tb", "ts", "tg", True),
        (7, "stock", "tb2", "ts2", "sb", True), (8, None, "nb", "ns", "ng", True), (9, None, "mb", "ms", "mg", True),
        (10, "goods", "gb", "gs", "gg", True), (11, "wares", "vb", "gs", "vg", True), (12, "sales", "q", "q", "q", None)]
    config = spark.createDataFrame(rows, "config_key int, source string, bronze_nb string, silver_nb string, "
                                         "gold_nb string, is_active boolean")
    assert {r.config_key: r.outcome for r in feed_outcomes(config).collect()} == {
        1: "load", 2: "inactive", 3: "unclear", 4: "unclear", 5: "unclear", 6: "unsupported", 7: "unsupported",
        8: "unsupported", 9: "unsupported", 10: "unclear", 11: "unclear", 12: "inactive"}


@dataclass(frozen=True)
class ChangedInputs(Inputs):
    changed: DataFrame = None

    @property
    def feed_config(self):
        return self.changed
