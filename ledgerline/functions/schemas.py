"""Declared schemas of the tables the jobs write.

The jobs never infer a schema from data: a declared schema is stable across
deliveries and lets empty inputs be read back.  API payloads are read field
by field with exact JSON types (see ``functions.json_values``).
"""

from pyspark.sql import types as T

# The six data columns of a sales line, in delivery order.
SALE_LINE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

SALE_LINE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
])

AUDIT_FIELDS = [
    T.StructField("lh_created_date", T.TimestampType()),
    T.StructField("lh_updated_date", T.TimestampType()),
]

PARTITION_COLUMNS = ["part_year", "part_month"]

SALES_FACT = T.StructType(list(SALE_LINE.fields) + AUDIT_FIELDS + [
    T.StructField("part_year", T.IntegerType()),
    T.StructField("part_month", T.IntegerType()),
])

CUSTOMER_COLUMNS = ["id", "name", "username", "email", "city", "lat", "lng", "street", "suite",
                    "phone", "website", "company_name", "company_bs", "company_catch_phrase"]

CUSTOMER_DIMENSION = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[1:]]
    + AUDIT_FIELDS)

WEATHER_COLUMNS = ["customer_id", "lat", "lon", "temp", "humidity", "weather_description_long",
                   "weather_description", "sunrise_time", "sunset_time"]

WEATHER_DIMENSION = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("weather_description_long", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("sunrise_time", T.TimestampType()),
    T.StructField("sunset_time", T.TimestampType()),
] + AUDIT_FIELDS)

CONFIG_TEXT_COLUMNS = [
    "project", "source", "source_type", "source_desc", "source_file_name", "source_format",
    "index_if_excel", "endpoint_if_api", "api_qry_parm", "source_query_if_db", "data_nature",
    "adls_storage_account", "adls_container", "adls_inbound_path", "adls_path",
    "bronze_nb", "silver_nb", "gold_nb", "target_schema", "target_table",
]

FEED_CONFIG = T.StructType(
    [T.StructField("config_key", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CONFIG_TEXT_COLUMNS]
    + [T.StructField("last_load_date", T.DateType()),
       T.StructField("is_active", T.BooleanType()),
       T.StructField("created_date", T.DateType()),
       T.StructField("updated_date", T.DateType())])

RUN_LOG = T.StructType([
    T.StructField("project_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("notebook_name", T.StringType()),
    T.StructField("notebook_path", T.StringType()),
    T.StructField("notebook_status", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("log_message", T.StringType()),
])

CUSTOMER_VERSIONS = ", ".join(["id long", "version int", *(f"{c} string" for c in CUSTOMER_COLUMNS[1:]),
                               "valid_from timestamp", "response_id long"])
