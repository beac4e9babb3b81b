"""Every query that has reference SQL agrees with it on the sample and odd inputs."""

import pytest

from ledgerline import queries
from ledgerline.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

ORDERED = {"customer_quantity"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_folder, name):
    df = getattr(queries, name)(spark, small_folder)
    assert_same_rows(df, small_folder, REFERENCE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    df = getattr(queries, name)(spark, odd_folder)
    assert_same_rows(df, odd_folder, REFERENCE_SQL[name], ordered=name in ORDERED)
