"""The customer feed: API pages -> raw records -> flat, checked records -> dimension.

Each successful page of the paged customer API is a JSON array of customer
objects.  Records are flattened, checked with the e-mail rule, and merged into
the customer dimension on ``id`` (latest accepted values win; no deletes and
no history).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.columns import audit_columns, fill_url_template, never_updated, utc_date
from ledgerline.functions.json_values import (as_array, integer_field, is_object, object_field, parse_json_text,
                                              text_field)
from ledgerline.functions.schemas import CUSTOMER_COLUMNS
from ledgerline.operators.groups import linked_groups
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.quality import email_rule
from ledgerline.plans.config import feed_setting_column

RECORD_KEY = ["response_id", "position"]
EMAIL_RULE = "email"


def readable_page(status: Column, body: Column) -> Column:
    """A successful response whose body is one well-formed JSON array."""
    return (status == 200) & as_array(parse_json_text(body)).isNotNull()


def customer_bronze(responses: DataFrame) -> DataFrame:
    """One raw nested row per customer object of each readable page.

    JSON types are checked exactly: a field of the wrong type (a number where
    text is expected, a fraction or text where an integer id is expected) is
    NULL, missing fields are NULL and unknown ones are ignored; text is kept
    exactly as sent.  Array elements that are not objects are skipped without
    losing the rest of the page.
    """
    pages = (responses.where(F.col("status_code") == 200)
             .select("response_id", "fetched_at", as_array(parse_json_text(F.col("body"))).alias("page")))
    elements = pages.select("response_id", "fetched_at", F.posexplode("page").alias("position", "obj"))
    obj = F.col("obj")
    geo = {"lat": text_field(obj, "$.address.geo.lat"), "lng": text_field(obj, "$.address.geo.lng")}
    address = {"street": text_field(obj, "$.address.street"), "suite": text_field(obj, "$.address.suite"),
               "city": text_field(obj, "$.address.city"), "zipcode": text_field(obj, "$.address.zipcode"),
               "geo": object_field(obj, "$.address.geo", geo)}
    company = {"name": text_field(obj, "$.company.name"), "bs": text_field(obj, "$.company.bs"),
               "catchPhrase": text_field(obj, "$.company.catchPhrase")}
    return elements.where(is_object(obj)).select(
        "response_id", F.col("position").cast("int").alias("position"), "fetched_at",
        integer_field(obj, "$.id").alias("id"),
        *[text_field(obj, f"$.{name}").alias(name) for name in ("name", "username", "email", "phone", "website")],
        object_field(obj, "$.address", address).alias("address"),
        object_field(obj, "$.company", company).alias("company"))


def flatten_customers(bronze: DataFrame) -> DataFrame:
    """Flat customer columns; a missing parent object gives NULL leaves."""
    return bronze.select(
        "response_id", "position", "fetched_at", "id", "name", "username", "email",
        F.col("address.city").alias("city"), F.col("address.geo.lat").alias("lat"),
        F.col("address.geo.lng").alias("lng"), F.col("address.street").alias("street"),
        F.col("address.suite").alias("suite"), "phone", "website",
        F.col("company.name").alias("company_name"), F.col("company.bs").alias("company_bs"),
        F.col("company.catchPhrase").alias("company_catch_phrase"))


def checked_customers(responses: DataFrame, load_instant: Column | None = None) -> DataFrame:
    """Flat records with audit stamps and a ``passes`` flag for the e-mail rule."""
    flat = flatten_customers(customer_bronze(responses))
    return flat.withColumns(audit_columns(load_instant)).withColumn("passes", email_rule(F.col("email")))


SILVER_COLUMNS = RECORD_KEY + CUSTOMER_COLUMNS + ["lh_created_date", "lh_updated_date"]


def customer_silver(checked: DataFrame) -> DataFrame:
    """Accepted records with their response, position and audit stamps."""
    return checked.where(F.col("passes")).select(*SILVER_COLUMNS)


def customer_quarantine(checked: DataFrame) -> DataFrame:
    """Rejected records, tagged with the rule they broke."""
    return checked.where(~F.col("passes")).select(
        *SILVER_COLUMNS, F.lit("bad").alias("data_quality"), F.lit(EMAIL_RULE).alias("quality_violation"))


def customer_dimension(checked: DataFrame, load_instant: Column | None = None, one_batch: bool = False) -> DataFrame:
    """The dimension after merging every page in fetch order, or all pages at once (``one_batch``).

    One row per non-NULL id with its latest accepted record; records with a
    NULL id never match and stay rows of their own.  ``lh_updated_date`` is
    the never-updated stamp unless more than one batch wrote the row.
    """
    now = load_instant if load_instant is not None else F.current_timestamp()
    good = checked.where(F.col("passes"))
    latest = latest_per_key(good, "id", ["fetched_at", "response_id", "position"], CUSTOMER_COLUMNS,
                            batch="response_id", null_keys_apart=True)
    if one_batch:
        latest = latest.withColumn("rewritten", F.lit(False))
    return latest.select(*CUSTOMER_COLUMNS, now.alias("lh_created_date"),
                         F.when(F.col("rewritten"), now).otherwise(never_updated()).alias("lh_updated_date"))


def customer_quarantine_summary(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day: responses, failed responses, records, accepted, quarantined, NULL ids."""
    per_response = responses.groupBy(utc_date(F.col("fetched_at")).alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.coalesce(readable_page(F.col("status_code"), F.col("body")), F.lit(False)), 1))
        .alias("failed_responses"))
    checked = checked_customers(responses)
    per_record = checked.groupBy(utc_date(F.col("fetched_at")).alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("passes"), 1)).alias("accepted"),
        F.count(F.when(~F.col("passes"), 1)).alias("quarantined"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"))
    zero = F.lit(0).cast("bigint")
    return per_response.join(per_record, "fetch_day", "left").select(
        "fetch_day", "responses", "failed_responses",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("records", "accepted", "quarantined", "null_ids")])


def current_customers(checked: DataFrame, responses: DataFrame) -> DataFrame:
    """Accepted customers of the latest UTC fetch day, one latest record per non-NULL id."""
    latest_day = responses.agg(F.max(utc_date(F.col("fetched_at")))).scalar()
    today = checked.where(F.col("passes") & (utc_date(F.col("fetched_at")) == latest_day))
    return latest_per_key(today, "id", ["fetched_at", "response_id", "position"], ["lat", "lng"])


def weather_requests(checked: DataFrame, responses: DataFrame, config: DataFrame) -> DataFrame:
    """One weather request URL per current customer.

    The URL is the weather feed's endpoint followed by its query template
    with latitude, longitude and an empty key slot; the key itself is added
    by the transport and never lands in a column.
    """
    endpoint = feed_setting_column(config, "weather", "endpoint_if_api")
    template = feed_setting_column(config, "weather", "api_qry_parm")
    url = F.concat(endpoint, fill_url_template(template, F.col("lat"), F.col("lng"), F.lit("")))
    return current_customers(checked, responses).select(
        F.col("id").alias("customer_id"), "lat", "lng", url.alias("url"))


TRACKED_FIELDS = ["name", "email", "phone", "website", "company_name", "city"]


def customer_changes(checked: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Every change of a tracked field between consecutive accepted records of a customer.

    Records are ordered by fetch (fetched_at, response_id); of several records of
    a customer on one page, only the last counts, as in the dimension.  One row per (id, record, field)
    whose value differs from the previous record's (NULLs compare as values).
    These are the overwrites the customer dimension applies without history.
    """
    good = (checked.where(F.col("passes") & F.col("id").isNotNull())
            .groupBy("id", "fetched_at", "response_id")
            .agg(F.max_by(F.struct(*fields), "position").alias("last"))
            .select("id", "fetched_at", "response_id", "last.*"))
    order = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    values = [F.struct(F.lit(f).alias("field"), F.col(f).alias("new_value"),
                       F.lag(F.col(f)).over(order).alias("old_value")) for f in fields]
    stepped = good.select("id", "response_id", "fetched_at",
                          F.row_number().over(order).alias("step"), F.array(*values).alias("diffs"))
    return (stepped.where(F.col("step") > 1)
            .select("id", "response_id", "fetched_at", F.explode("diffs").alias("d"))
            .where(~F.col("d.old_value").eqNullSafe(F.col("d.new_value")))
            .select(F.col("id").alias("customer_id"), "response_id", "fetched_at",
                    F.col("d.field").alias("field"), F.col("d.old_value").alias("old_value"),
                    F.col("d.new_value").alias("new_value")))


def new_versions(checked: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions that accepted records open on top of the stored ``versions``.

    Records follow each other by ``fetched_at`` and ``response_id``; of several records of a
    customer in one response the last counts.  A record opens a version if any value differs
    from the version before (NULLs are equal), or if it is the customer's first.
    """
    values = F.struct(*CUSTOMER_COLUMNS[1:])
    records = (checked.where(F.col("passes") & F.col("id").isNotNull()).groupBy("id", "fetched_at", "response_id")
               .agg(F.max_by(values, "position").alias("held")).withColumn("stored", F.lit(None).cast("int")))
    latest = (versions.join(records.select("id").distinct(), "id", "left_semi").groupBy("id")
              .agg(F.max_by(F.struct(F.col("valid_from").alias("fetched_at"), "response_id", values.alias("held"),
                                     F.col("version").alias("stored")), "version").alias("last"))
              .select("id", "last.*"))
    order = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    base = F.max("stored").over(Window.partitionBy("id"))
    started = F.last("stored", ignorenulls=True).over(order)
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(order))
    # Nothing before the stored version can open one; without a stored version everything can.
    opened = (records.unionByName(latest).withColumns({"changed": changed, "base": base, "started": started})
              .where(F.col("stored").isNull() & F.col("changed") & (F.col("base").isNull() | F.col("started").isNotNull())))
    number = F.coalesce("base", F.lit(0)) + F.row_number().over(order)
    return opened.select("id", number.cast("int").alias("version"), "held.*", F.col("fetched_at").alias("valid_from"),
                         "response_id")


def sales_with_customer_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with its customer's details as they were on the day of the sale.

    The highest version that began on that UTC day or earlier counts.  Sales before the
    customer's first version, and those without a date or a known customer, get NULLs.
    """
    details = ["version", "email", "phone", "city", "company_name"]
    began = (versions.groupBy(F.col("id").alias("version_of"), utc_date(F.col("valid_from")).alias("since"))
             .agg(F.max(F.struct(*details)).alias("held"))
             .withColumn("until", F.lead("since").over(Window.partitionBy("version_of").orderBy("since"))))
    in_force = ((F.col("customer_id") == F.col("version_of")) & (F.col("order_date") >= F.col("since"))
                & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))))
    return sales.join(began, in_force, "left").select(
        "order_id", "customer_id", "product_id", "order_date", "sales_amount", *[F.col(f"held.{c}") for c in details])


def duplicate_customers(checked: DataFrame) -> DataFrame:
    """Customer ids that share e-mail addresses, old ones included, directly or through other ids.

    Outer spaces and the case of the letters A to Z don't tell addresses apart.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    address = F.translate(F.trim("email"), upper, lower)
    known = checked.where(F.col("passes")).select("id", F.nullif(address, F.lit("@")).alias("address"))
    return linked_groups(known, "id", "address").select(
        F.col("id").alias("customer_id"), F.col("group_id").alias("person_id"), "n_ids")
