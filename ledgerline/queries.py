"""Every query of the library as a function of (spark, input folder).

Each function reads the raw tables it needs from ``folder`` (see
``ledgerline.sources.tables``), builds its plan from the ``plans`` modules and
returns the result DataFrame without running it.  The chains are shared:
reports start from the same fact and dimension plans that the loads produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.schemas import CUSTOMER_VERSIONS
from ledgerline.plans import audit, config, customers, reports, sales, weather
from ledgerline.sources.tables import Inputs


# --- building blocks ---------------------------------------------------------------

def _typed_config(spark: SparkSession, folder: str) -> DataFrame:
    return config.typed_feed_config(Inputs(spark, folder).feed_config)


def _sales_plan(spark: SparkSession, folder: str) -> sales.SalesRuns:
    src = Inputs(spark, folder)
    header, types = sales.contract_columns(src.delivery_contract)
    verdicts = sales.file_verdicts(src.sale_files, header, types)
    start = config.feed_setting_column(_typed_config(spark, folder), "sales", "last_load_date")
    return sales.plan_sales_runs(src.sale_rows, verdicts, start)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_fact(_sales_plan(spark, folder))


def _sales_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_view(_fact(spark, folder))


def _checked_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.checked_customers(Inputs(spark, folder).customer_responses)


def _customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_dimension(_checked_customers(spark, folder))


def _conditions(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_conditions(Inputs(spark, folder).weather_responses)


def _weather_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_dimension(_conditions(spark, folder))


def _customer_weather(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_weather_view(_customer_dimension(spark, folder), _weather_dimension(spark, folder))


def _customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_totals(_sales_view(spark, folder), _customer_weather(spark, folder))


# --- config ------------------------------------------------------------------------

def typed_feed_config(spark: SparkSession, folder: str) -> DataFrame:
    """The feed config with typed dates and flag."""
    return _typed_config(spark, folder)


def stage_config_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Which active config row drives each stage job."""
    return config.stage_config_lookup(_typed_config(spark, folder))


# --- sales feed --------------------------------------------------------------------

def delivery_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivered sales file differs from the contract."""
    src = Inputs(spark, folder)
    header, types = sales.contract_columns(src.delivery_contract)
    return sales.delivery_schema_report(src.sale_files, header, types)


def sales_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delivered files that match the contract."""
    src = Inputs(spark, folder)
    header, types = sales.contract_columns(src.delivery_contract)
    return sales.sales_bronze(src.sale_rows, sales.file_verdicts(src.sale_files, header, types))


def sales_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery day's increment above the configured watermark."""
    src = Inputs(spark, folder)
    header, types = sales.contract_columns(src.delivery_contract)
    verdicts = sales.file_verdicts(src.sale_files, header, types)
    run_day = sales.latest_delivery_day(src.sale_files)
    start = config.feed_setting_column(_typed_config(spark, folder), "sales", "last_load_date")
    return sales.sales_silver(src.sale_rows, verdicts, run_day, start)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after loading every delivery day in order."""
    return _fact(spark, folder)


def late_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines the incremental load leaves out, with the reason."""
    return sales.late_sales_rows(_sales_plan(spark, folder))


def sales_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines loaded, late and rejected."""
    return sales.sales_load_reconciliation(_sales_plan(spark, folder))


def late_line_age(spark: SparkSession, folder: str) -> DataFrame:
    """How many days before the watermark each file's late lines are dated."""
    return sales.late_line_age(_sales_plan(spark, folder))


def watermark_history(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark before and after each sales run, with its lines by outcome."""
    return sales.watermark_history(_sales_plan(spark, folder))


def sales_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's watermark after the sales load."""
    return sales.sales_watermark(_typed_config(spark, folder), _fact(spark, folder))


def duplicate_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once within the same file."""
    return sales.duplicate_sale_lines(Inputs(spark, folder).sale_rows)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files that repeat an earlier file's content."""
    src = Inputs(spark, folder)
    return sales.resent_files(src.sale_files, src.sale_rows)


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered header names normalized to identifiers, with clashes flagged."""
    return sales.normalize_column_names(Inputs(spark, folder).sale_files)


# --- customer feed -----------------------------------------------------------------

def customer_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Raw nested customer records of every readable API page."""
    return customers.customer_bronze(Inputs(spark, folder).customer_responses)


def customer_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Flat customer records that pass the e-mail rule."""
    return customers.customer_silver(_checked_customers(spark, folder))


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Flat customer records that fail the e-mail rule."""
    return customers.customer_quarantine(_checked_customers(spark, folder))


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after merging every page in fetch order."""
    return _customer_dimension(spark, folder)


def customer_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: responses, records, accepted and quarantined."""
    return customers.customer_quarantine_summary(Inputs(spark, folder).customer_responses)


def weather_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One weather request URL per current customer."""
    src = Inputs(spark, folder)
    return customers.weather_requests(_checked_customers(spark, folder), src.customer_responses,
                                      _typed_config(spark, folder))


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field changes between consecutive accepted records of each customer."""
    return customers.customer_changes(_checked_customers(spark, folder))


# --- weather feed ------------------------------------------------------------------

def weather_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every reported weather condition with its position."""
    return weather.weather_silver(_conditions(spark, folder))


def weather_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The customer weather dimension from each customer's latest usable response."""
    return _weather_dimension(spark, folder)


def customer_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """All conditions currently reported at each customer's address."""
    return weather.customer_conditions(_conditions(spark, folder))


def weather_condition_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first condition per fetch day, and responses with several conditions."""
    return weather.weather_condition_mix(_conditions(spark, folder))


def weather_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose latest weather call gave nothing usable."""
    src = Inputs(spark, folder)
    return weather.weather_fetch_failures(src.weather_responses, _weather_dimension(spark, folder))


def weather_refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose weather is missing or stale."""
    src = Inputs(spark, folder)
    return weather.weather_refetch_list(_customer_dimension(spark, folder), _conditions(spark, folder),
                                        src.weather_responses)


# --- model views and reports -------------------------------------------------------

def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their sale amount."""
    return _sales_view(spark, folder)


def customer_weather_view(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their current weather."""
    return _customer_weather(spark, folder)


def consolidated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its customer and the weather at their address."""
    return reports.consolidated_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per customer with details and weather."""
    return reports.customer_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per customer id and name."""
    return _customer_totals(spark, folder)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with one of the five highest distinct totals."""
    return reports.top_customers(_customer_totals(spark, folder))


def sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer ranked by total sales."""
    return reports.sales_rank(_customer_totals(spark, folder))


def weather_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average sale amount per weather condition."""
    return reports.weather_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount and buying customers per city."""
    return reports.city_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def product_weather_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and amount per product and weather condition."""
    return reports.product_weather_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def product_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and amount per product and customer city."""
    return reports.product_city_sales(_sales_view(spark, folder), _customer_weather(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals by period, product and customer city at every level."""
    return reports.sales_cube(_sales_view(spark, folder), _customer_dimension(spark, folder))


def sales_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its customer's details as of that day."""
    versions = customers.new_versions(_checked_customers(spark, folder), spark.createDataFrame([], CUSTOMER_VERSIONS))
    return customers.sales_with_customer_version(_sales_view(spark, folder), versions)


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that belong to one person, by shared e-mail addresses."""
    return customers.duplicate_customers(_checked_customers(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers per month, and those who also bought in the month before."""
    return reports.repeat_customers(_fact(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """In how many orders every two products were bought together."""
    return reports.products_bought_together(_fact(spark, folder))


def top_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The five best customers in each city."""
    return reports.top_customers_per_city(
        reports.customer_sales(_sales_view(spark, folder), _customer_weather(spark, folder)))


def point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose weather coordinates equal the check point."""
    return reports.point_lookup(_customer_weather(spark, folder))


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Why some sales are missing from the customer reports."""
    return reports.unmatched_sales(_sales_view(spark, folder), _customer_weather(spark, folder),
                                   _customer_dimension(spark, folder),
                                   customers.customer_quarantine(_checked_customers(spark, folder)))


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales amount per product."""
    return reports.product_totals(_sales_view(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with one of the five highest distinct totals."""
    return reports.top_products(reports.product_totals(_sales_view(spark, folder)))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average ordered quantity per product."""
    return reports.product_sales(_fact(spark, folder))


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact lines with an order id."""
    return reports.order_count(_fact(spark, folder))


def customer_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per customer, sorted by customer id."""
    return reports.customer_quantity(_fact(spark, folder))


def latest_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest order date in the fact."""
    return reports.latest_order_date(_fact(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, quantity and amount per fact month."""
    return reports.monthly_sales(_sales_view(spark, folder))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day and counts per customer."""
    return reports.customer_order_span(_fact(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and amount per order."""
    return reports.order_totals(_sales_view(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five best products in each fact month."""
    return reports.top_products_per_month(_sales_view(spark, folder))


def approx_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per product."""
    return reports.approx_customers_per_product(_fact(spark, folder))


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per fact month."""
    return reports.approx_monthly_customers(_fact(spark, folder))


def sales_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of the per-line amount."""
    return reports.sales_amount_quantiles(_sales_view(spark, folder))


# --- audit log ---------------------------------------------------------------------

def scrub_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Audit log rows with cleaned messages."""
    return audit.scrub_log_messages(Inputs(spark, folder).load_log)


def stage_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, successes and failures per stage job."""
    return audit.stage_run_summary(Inputs(spark, folder).load_log)


def interrupted_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Sales files whose load never reached a successful gold stage."""
    return audit.interrupted_loads(Inputs(spark, folder).load_log)


def file_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from delivery to the first successful gold stage, per delivered sales file."""
    src = Inputs(spark, folder)
    return audit.file_load_latency(src.sale_files, src.load_log)
