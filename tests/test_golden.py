"""The six-sale example pins every report."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import customers, reports, sales, weather
from tests.builders import CONTRACT_HEADER, CONTRACT_TYPES, d, golden


@pytest.fixture(scope="module")
def model(spark):
    sale_rows, sale_files, responses, weather_responses = golden(spark)
    verdicts = sales.file_verdicts(sale_files, CONTRACT_HEADER, CONTRACT_TYPES)
    plan = sales.plan_sales_runs(sale_rows, verdicts, None)
    fact = sales.sales_fact(plan)
    checked = customers.checked_customers(responses)
    dim = customers.customer_dimension(checked)
    wdim = weather.weather_dimension(weather.weather_conditions(weather_responses))
    cw = reports.customer_weather_view(dim, wdim)
    view = reports.sales_view(fact)
    return {"sale_rows": sale_rows, "verdicts": verdicts, "fact": fact, "view": view, "cw": cw,
            "checked": checked}


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_consolidated_sales_keeps_sales_of_customers_with_weather(model):
    rows = reports.consolidated_sales(model["view"], model["cw"]).collect()
    assert sorted((r.customer_id, r.quantity) for r in rows) == [(1, 1), (1, 2), (2, 5), (5, 1)]


def test_customer_totals_and_top_customers(model):
    totals = reports.customer_totals(model["view"], model["cw"])
    assert as_map(totals, "customer_id", "sales_amount") == {1: Decimal("25"), 2: Decimal("25"), 5: Decimal("8")}
    assert sorted(r.customer_id for r in reports.top_customers(totals, k=1).collect()) == [1, 2]
    assert sorted(r.customer_id for r in reports.top_customers(totals).collect()) == [1, 2, 5]
    ranks = as_map(reports.sales_rank(totals), "customer_id", "sales_rank")
    assert ranks == {1: 1, 2: 1, 5: 2}


def test_customer_sales_has_one_row_per_customer(model):
    rows = reports.customer_sales(model["view"], model["cw"]).collect()
    assert {r.customer_id: r.total_sales_amount for r in rows} == {1: 25, 2: 25, 5: 8}
    assert all(r.weather_description in ("Rain", "Clear") for r in rows)


def test_weather_sales_averages_over_sales(model):
    got = as_map(reports.weather_sales(model["view"], model["cw"]), "weather_description", "avg_sales_amount")
    assert got == {"Rain": Decimal("11.000000"), "Clear": Decimal("25.000000")}


def test_product_reports(model):
    assert as_map(reports.product_sales(model["fact"]), "product_id", "average_order_quantity") == {
        10: Decimal("2.666667"), 11: Decimal("2.500000"), 12: Decimal("3.000000")}
    totals = reports.product_totals(model["view"])
    assert as_map(totals, "product_id", "sales_amount") == {10: 54, 11: 9, 12: 6}
    assert sorted(r.product_id for r in reports.top_products(totals, k=2).collect()) == [10, 11]


def test_checks(model):
    assert reports.order_count(model["fact"]).first()[0] == 6
    assert [tuple(r) for r in reports.customer_quantity(model["fact"]).collect()] == [
        (1, 3), (2, 5), (3, 3), (4, 4), (5, 1)]
    assert reports.latest_order_date(model["fact"]).first()[0] == d("2024-01-17")


def test_watermark_keeps_strictly_later_lines(model, spark):
    plan = sales.plan_sales_runs(model["sale_rows"], model["verdicts"], d("2023-12-01"))
    fact = sales.sales_fact(plan)
    assert sorted(r.order_id for r in fact.collect()) == [3, 4, 5, 6]
    assert reports.latest_order_date(fact).first()[0] == d("2024-01-17")
    late = sales.late_sales_rows(plan).collect()
    assert sorted((r.order_id, r.reason) for r in late) == [(1, "late"), (2, "late")]


def test_quarantine_holds_the_bad_email(model):
    bad = customers.customer_quarantine(model["checked"]).collect()
    assert [(r.id, r.quality_violation, r.data_quality) for r in bad] == [(3, "email", "bad")]
    assert customers.customer_silver(model["checked"]).count() == 4
    assert model["fact"].where(F.col("lh_updated_date") != F.timestamp_seconds(F.lit(-2208988800))).count() == 0
