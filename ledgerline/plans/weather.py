"""The weather feed: one API response per customer -> conditions -> dimension.

A response is one JSON object; its ``weather`` array lists the conditions
reported at the customer's address.  Silver keeps every condition with its
position; the dimension keeps, per customer, the first condition of the
latest response that reported any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.columns import audit_columns, never_updated, utc_date
from ledgerline.functions.json_values import (as_array, integer_field, is_object, number_field, parse_json_text,
                                              text_field)
from ledgerline.functions.schemas import WEATHER_COLUMNS
from ledgerline.operators.latest import latest_per_key

SILVER_COLUMNS = ["response_id", "customer_id", "condition_pos", "lat", "lon", "temp", "humidity",
                  "weather_description_long", "weather_description", "sunrise_time", "sunset_time",
                  "lh_created_date", "lh_updated_date"]
DIMENSION_VALUES = [c for c in WEATHER_COLUMNS if c != "customer_id"]


def readable_object(status: Column, body: Column) -> Column:
    """A successful response whose body is one well-formed JSON object."""
    return (status == 200) & is_object(parse_json_text(body))


def weather_conditions(responses: DataFrame, load_instant: Column | None = None) -> DataFrame:
    """One row per reported condition, with ``fetched_at`` kept for ordering.

    JSON types are checked exactly: coordinates and temperature must be JSON
    numbers, humidity and sun times JSON integers (a fractional humidity is
    NULL), condition names JSON strings.  A missing, NULL or empty ``weather``
    array gives no row; so do other statuses and unreadable bodies.  Sun times
    are UTC instants from epoch seconds; the payload's zone offset is not
    applied.
    """
    parsed = (responses.where(F.col("status_code") == 200)
              .select("response_id", "customer_id", "fetched_at", parse_json_text(F.col("body")).alias("w"))
              .where(is_object(F.col("w"))))
    rows = parsed.select("response_id", "customer_id", "fetched_at", "w",
                         F.posexplode(as_array(F.col("w"), "$.weather"))
                         .alias("condition_pos", "c"))
    w, c = F.col("w"), F.col("c")
    return rows.select(
        "response_id", "customer_id", "fetched_at", F.col("condition_pos").cast("int").alias("condition_pos"),
        number_field(w, "$.coord.lat").alias("lat"), number_field(w, "$.coord.lon").alias("lon"),
        number_field(w, "$.main.temp").alias("temp"), integer_field(w, "$.main.humidity").alias("humidity"),
        text_field(c, "$.description").alias("weather_description_long"),
        text_field(c, "$.main").alias("weather_description"),
        F.timestamp_seconds(integer_field(w, "$.sys.sunrise")).alias("sunrise_time"),
        F.timestamp_seconds(integer_field(w, "$.sys.sunset")).alias("sunset_time"),
    ).withColumns(audit_columns(load_instant))


def weather_silver(conditions: DataFrame) -> DataFrame:
    """Silver rows: every condition with its response and position."""
    return conditions.select(*SILVER_COLUMNS)


def weather_dimension(conditions: DataFrame, load_instant: Column | None = None) -> DataFrame:
    """One row per customer from the first condition of its latest usable response.

    Responses are merged in fetch order (fetched_at, then response_id); a
    later failed, empty or unreadable response leaves the row as it was.
    """
    now = load_instant if load_instant is not None else F.current_timestamp()
    first = conditions.where(F.col("condition_pos") == 0)
    latest = latest_per_key(first, "customer_id", ["fetched_at", "response_id"], DIMENSION_VALUES,
                            batch="response_id", null_keys_apart=True)
    return latest.select(*WEATHER_COLUMNS, now.alias("lh_created_date"),
                         F.when(F.col("rewritten"), now).otherwise(never_updated()).alias("lh_updated_date"))


def latest_usable_responses(conditions: DataFrame) -> DataFrame:
    """``customer_id`` and ``response_id`` of each customer's latest usable response."""
    first = conditions.where(F.col("condition_pos") == 0)
    latest = latest_per_key(first, "customer_id", ["fetched_at", "response_id"], [])
    return latest.select("customer_id", F.col("latest_response_id").alias("response_id"))


def customer_conditions(conditions: DataFrame) -> DataFrame:
    """Every condition of each customer's current response, in reported order."""
    current = latest_usable_responses(conditions)
    return conditions.join(current, ["customer_id", "response_id"], "left_semi").select(
        "customer_id", "response_id", "condition_pos", "weather_description", "weather_description_long")


def weather_fetch_failures(responses: DataFrame, dimension: DataFrame) -> DataFrame:
    """Customers whose most recent weather call produced nothing usable, and why."""
    latest = latest_per_key(responses, "customer_id", ["fetched_at", "response_id"],
                            ["status_code", "body"])
    conditions = as_array(parse_json_text(F.col("body")), "$.weather")
    outcome = (F.when(F.col("status_code") != 200, F.lit("http_error"))
               .when(~F.coalesce(readable_object(F.col("status_code"), F.col("body")), F.lit(False)),
                     F.lit("unreadable"))
               .when(F.coalesce(F.size(conditions), F.lit(0)) <= 0, F.lit("empty"))
               .otherwise(F.lit("ok")))
    known = dimension.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("has_weather"))
    return (latest.withColumn("outcome", outcome).where(F.col("outcome") != "ok")
            .join(known, "customer_id", "left")
            .select("customer_id", F.col("latest_response_id").alias("response_id"),
                    F.col("latest_fetched_at").alias("fetched_at"), "status_code", "outcome",
                    F.coalesce(F.col("has_weather"), F.lit(False)).alias("has_weather")))


def weather_refetch_list(customers: DataFrame, conditions: DataFrame, responses: DataFrame,
                         max_age_days: int = 365) -> DataFrame:
    """Customers whose weather is missing ('never') or older than ``max_age_days`` ('stale').

    Age is measured against the latest fetch of any weather response.
    """
    as_of = responses.agg(F.max("fetched_at")).scalar()
    usable = (conditions.where(F.col("condition_pos") == 0)
              .groupBy("customer_id").agg(F.max("fetched_at").alias("last_fetch")))
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct()
    cutoff = as_of - F.make_interval(days=F.lit(max_age_days))
    return (ids.join(usable, "customer_id", "left")
            .select("customer_id", "last_fetch",
                    F.when(F.col("last_fetch").isNull(), F.lit("never"))
                    .when(F.col("last_fetch") < cutoff, F.lit("stale")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def weather_condition_mix(conditions: DataFrame) -> DataFrame:
    """Per UTC fetch day and first reported condition: responses, customers, and how many
    responses reported several conditions, with the condition's share of that day's responses.

    The dimension keeps only the first condition; this shows what it leaves out.
    """
    per_response = conditions.groupBy("response_id").agg(
        F.max(F.when(F.col("condition_pos") == 0, F.struct("fetched_at", "customer_id", "weather_description")))
        .alias("first"),
        F.count(F.lit(1)).alias("n_conditions"))
    rows = per_response.select(utc_date(F.col("first.fetched_at")).alias("fetch_day"),
                               F.col("first.customer_id").alias("customer_id"),
                               F.col("first.weather_description").alias("weather_description"),
                               "n_conditions")
    mix = rows.groupBy("fetch_day", "weather_description").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.count(F.when(F.col("n_conditions") > 1, 1)).alias("n_with_several"))
    day_total = F.sum("n_responses").over(Window.partitionBy("fetch_day"))
    return mix.withColumn("share", F.round(F.col("n_responses") / day_total, 6))
