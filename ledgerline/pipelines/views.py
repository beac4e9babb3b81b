"""Persistent model and report views, layered on the loaded catalog tables.

Each view is SQL text over the store's tables and earlier views, so the
catalog keeps the whole chain unmaterialised; every view returns the same
rows as the DataFrame function of the same purpose in ``plans.reports``.
Views live in their own database (``<database>_views``) because the model
view ``customer_weather`` shares its name with the weather dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.pipelines.store import Store

# View name -> SQL, in dependency order.  ``{db}`` is the tables' database, ``{vdb}`` the views'.
VIEW_SQL = {
    "sales_amounts": """
        SELECT *, CAST(price * quantity AS DECIMAL(18,6)) AS sales_amount FROM {db}.sales""",
    "customer_weather": """
        SELECT c.id AS customer_id, c.name, c.email, c.phone, c.city, c.website, c.company_name,
               w.lat AS latitude, w.lon AS longitude, w.temp, w.humidity, w.weather_description,
               w.sunrise_time, w.sunset_time
        FROM {db}.customers c JOIN {db}.customer_weather w ON c.id = w.customer_id""",
    "consolidated_sales": """
        SELECT cw.customer_id, cw.name, cw.email, cw.phone, cw.city, cw.website, cw.company_name,
               cw.latitude, cw.longitude, cw.temp, cw.humidity, cw.weather_description,
               cw.sunrise_time, cw.sunset_time, s.quantity, s.price, s.sales_amount
        FROM {vdb}.sales_amounts s JOIN {vdb}.customer_weather cw ON s.customer_id = cw.customer_id""",
    "customer_sales": """
        SELECT customer_id, name, email, phone, city, company_name, website, latitude, longitude, temp,
               humidity, weather_description, sunrise_time, sunset_time,
               sum(sales_amount) AS total_sales_amount
        FROM {vdb}.consolidated_sales
        GROUP BY customer_id, name, email, phone, city, company_name, website, latitude, longitude, temp,
                 humidity, weather_description, sunrise_time, sunset_time""",
    "top_customers": """
        WITH totals AS (
          SELECT customer_id, name, sum(sales_amount) AS sales_amount
          FROM {vdb}.consolidated_sales GROUP BY customer_id, name),
        best AS (SELECT DISTINCT sales_amount FROM totals ORDER BY sales_amount DESC NULLS LAST LIMIT 5)
        SELECT customer_id, name, sales_amount FROM totals t
        WHERE EXISTS (SELECT 1 FROM best b WHERE b.sales_amount <=> t.sales_amount)""",
    "weather_sales": """
        SELECT weather_description,
               CAST(sum(sales_amount) / CAST(count(sales_amount) AS DECIMAL(20,0)) AS DECIMAL(18,6))
                 AS avg_sales_amount
        FROM {vdb}.consolidated_sales GROUP BY weather_description""",
    "product_sales": """
        SELECT product_id,
               CAST(CAST(sum(quantity) AS DECIMAL(38,0)) / CAST(count(quantity) AS DECIMAL(38,0))
                    AS DECIMAL(15,6)) AS average_order_quantity
        FROM {db}.sales GROUP BY product_id""",
    "top_products": """
        WITH totals AS (SELECT product_id, sum(sales_amount) AS sales_amount
                        FROM {vdb}.sales_amounts GROUP BY product_id),
        best AS (SELECT DISTINCT sales_amount FROM totals ORDER BY sales_amount DESC NULLS LAST LIMIT 5)
        SELECT product_id, sales_amount FROM totals t
        WHERE EXISTS (SELECT 1 FROM best b WHERE b.sales_amount <=> t.sales_amount)""",
}


def views_database(store: Store) -> str:
    """The database that holds the store's views."""
    return f"{store.database}_views"


def publish_views(spark: SparkSession, store: Store) -> DataFrame:
    """Create or replace the eight views; returns each view's name and row count."""
    views = views_database(store)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{views}` LOCATION '{store.path('_catalog_views')}'")
    db, vdb = f"`{store.database}`", f"`{views}`"
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {vdb}.`{name}` AS {sql.format(db=db, vdb=vdb)}")
    counts = None
    for name in VIEW_SQL:
        part = (spark.table(f"{views}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("view_name"), "n_rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
