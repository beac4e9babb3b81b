"""Model views and sales reports over the loaded fact and dimensions.

Reports that only need per-customer results aggregate the fact by customer
first and join the small per-customer result to the customer weather view.
The fact is never shuffled on ``customer_id`` for them, so one customer
holding a large share of all lines costs nothing extra: partial aggregation
folds its lines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.columns import (AVERAGE_QUANTITY, MONEY, exact_decimal_mean, exact_mean,
                                          sales_amount)
from ledgerline.operators.ranking import dense_rank_desc, top_k_dense, top_k_dense_per_group

CUSTOMER_WEATHER_COLUMNS = ["customer_id", "name", "email", "phone", "city", "website", "company_name",
                            "latitude", "longitude", "temp", "humidity", "weather_description",
                            "sunrise_time", "sunset_time"]
CUSTOMER_SALES_COLUMNS = ["customer_id", "name", "email", "phone", "city", "company_name", "website",
                          "latitude", "longitude", "temp", "humidity", "weather_description",
                          "sunrise_time", "sunset_time"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


# --- model views -----------------------------------------------------------------

def sales_view(fact: DataFrame) -> DataFrame:
    """Every fact row with ``sales_amount`` = price x quantity, rounded to six places."""
    return fact.withColumn("sales_amount", sales_amount(F.col("price"), F.col("quantity")))


def customer_weather_view(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Customers joined to their current weather; customers without weather drop out.

    Coordinates come from the weather side.
    """
    c = customers.select(F.col("id").alias("customer_id"), "name", "email", "phone", "city", "website",
                         "company_name")
    w = weather.select("customer_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                       "temp", "humidity", "weather_description", "sunrise_time", "sunset_time")
    return c.join(w, "customer_id").select(*CUSTOMER_WEATHER_COLUMNS)


def consolidated_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """One row per sale of a customer with weather, with the customer and weather columns.

    This is a row-level join on ``customer_id``; adaptive execution splits a
    hot customer's partition on the fact side.
    """
    s = sales.select("customer_id", "quantity", "price", "sales_amount")
    return s.join(customer_weather, "customer_id").select(
        *CUSTOMER_WEATHER_COLUMNS, "quantity", "price", "sales_amount")


def _per_customer(sales: DataFrame, *extra: str) -> DataFrame:
    """Fact folded to one row per (customer_id, extra...) before any join."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *extra)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("sales_amount").alias("sales_amount"),
                 F.count("sales_amount").alias("n_amounts"),
                 F.sum("quantity").alias("quantity")))


# --- customer reports ----------------------------------------------------------------

def customer_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Total sales amount per customer, with the customer's details and weather."""
    totals = _per_customer(sales).select("customer_id", F.col("sales_amount").alias("total_sales_amount"))
    return customer_weather.join(totals, "customer_id").select(*CUSTOMER_SALES_COLUMNS, "total_sales_amount")


def customer_totals(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Total sales amount per (customer_id, name) over customers with weather."""
    totals = _per_customer(sales).select("customer_id", "sales_amount")
    # The view has one row per customer, so each (customer_id, name) group is one customer.
    return customer_weather.select("customer_id", "name").join(totals, "customer_id")


def top_customers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Customers whose totals are among the k highest distinct totals, ties included."""
    return top_k_dense(totals, "sales_amount", k).select("customer_id", "name", "sales_amount")


def sales_rank(totals: DataFrame) -> DataFrame:
    """Every customer with the dense rank of its total (1 = highest, NULL last)."""
    return dense_rank_desc(totals, "sales_amount", "sales_rank").select(
        "customer_id", "name", "sales_amount", "sales_rank")


def weather_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Average sale amount per weather condition, over sales (not customers)."""
    per = _per_customer(sales).select("customer_id", "sales_amount", "n_amounts")
    grouped = (customer_weather.select("customer_id", "weather_description").join(per, "customer_id")
               .groupBy("weather_description")
               .agg(F.sum("sales_amount").alias("total"), F.sum("n_amounts").alias("n")))
    return grouped.select("weather_description",
                          exact_decimal_mean(F.col("total"), F.col("n"), MONEY).alias("avg_sales_amount"))


def city_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Sales amount, lines and buying customers per customer city."""
    per = _per_customer(sales)
    return (customer_weather.select("customer_id", "city").join(per, "customer_id")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.sum("sales_amount").cast("decimal(28,6)").alias("sales_amount")))


def product_weather_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Lines, quantity and amount per product under each weather condition at the buyer."""
    per = _per_customer(sales, "product_id")
    return (customer_weather.select("customer_id", "weather_description").join(per, "customer_id")
            .groupBy("product_id", "weather_description")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales_amount").cast("decimal(28,6)").alias("sales_amount")))


def product_city_sales(sales: DataFrame, customer_weather: DataFrame) -> DataFrame:
    """Lines and amount per product and customer city."""
    per = _per_customer(sales, "product_id")
    return (customer_weather.select("customer_id", "city").join(per, "customer_id")
            .groupBy("product_id", "city")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.sum("sales_amount").cast("decimal(28,6)").alias("sales_amount")))


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Per fact month, its buying customers and how many of them bought in the month before, too.

    A customer's month also counts for the next month as "bought before", so one
    aggregation per customer and month answers both and nothing is joined.
    """
    month = (F.col("part_year") * 12 + F.col("part_month") - 1).alias("month")
    bought = fact.where(F.col("order_date").isNotNull()).select(month, "customer_id").distinct()
    marks = bought.withColumns({"here": F.lit(True), "before": F.lit(False)}).unionByName(
        bought.where(F.col("customer_id").isNotNull()).select(
            (F.col("month") + 1).alias("month"), "customer_id", F.lit(False).alias("here"), F.lit(True).alias("before")))
    per_customer = marks.groupBy("month", "customer_id").agg(F.bool_or("here").alias("here"), F.bool_or("before").alias("before"))
    return per_customer.where("here").groupBy("month").agg(
        F.count("customer_id").alias("n_customers"), F.count_if("before").alias("repeat_customers")).select(
        F.floor(F.col("month") / 12).cast("int").alias("part_year"), (F.col("month") % 12 + 1).alias("part_month"),
        "n_customers", "repeat_customers")


def products_bought_together(fact: DataFrame, per_task: int = 1000) -> DataFrame:
    """In how many orders every two products were bought together.

    The products of an order are paired in chunks of about ``per_task``, so the pairs of a
    very large order spread over many tasks.
    """
    held = (fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct()
            .withColumn("chunks", F.ceil(F.count("*").over(Window.partitionBy("order_id")) / per_task)))
    first = held.select("order_id", F.col("product_id").alias("product_a"),
                        F.pmod(F.xxhash64("product_id"), F.col("chunks")).alias("chunk"))
    second = held.select("order_id", F.col("product_id").alias("product_b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    return (first.join(second, ["order_id", "chunk"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")))


def top_customers_per_city(customer_sales_df: DataFrame, k: int = 5) -> DataFrame:
    """The k best customers by total within each city, ties included."""
    ranked = top_k_dense_per_group(customer_sales_df, ["city"], "total_sales_amount", k, "city_rank")
    return ranked.select("city", "customer_id", "name", F.col("total_sales_amount").alias("sales_amount"),
                         F.col("city_rank").cast("int").alias("city_rank"))


def point_lookup(customer_weather: DataFrame, lat: float = -37.3159, lon: float = 81.1496) -> DataFrame:
    """Customers whose weather coordinates equal a point exactly."""
    return customer_weather.where((F.col("latitude") == F.lit(lat).cast("double"))
                                  & (F.col("longitude") == F.lit(lon).cast("double")))


def unmatched_sales(sales: DataFrame, customer_weather: DataFrame, customers: DataFrame,
                    quarantine: DataFrame) -> DataFrame:
    """Fact lines that the customer reports leave out, by reason."""
    per = (sales.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("sales_amount").alias("sales_amount")))
    missing = per.join(customer_weather.select("customer_id"), "customer_id", "left_anti")
    dim_ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id"),
                                                               F.lit(True).alias("in_dim"))
    rejected_ids = quarantine.where(F.col("id").isNotNull()).select(
        F.col("id").alias("customer_id"), F.lit(True).alias("in_quarantine")).distinct()
    classified = (missing.join(dim_ids, "customer_id", "left").join(rejected_ids, "customer_id", "left")
                  .withColumn("reason",
                              F.when(F.col("customer_id").isNull(), F.lit("no_customer_id"))
                              .when(F.col("in_dim"), F.lit("no_weather"))
                              .when(F.col("in_quarantine"), F.lit("rejected_customer"))
                              .otherwise(F.lit("unknown_customer"))))
    return classified.groupBy("reason").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("customer_id").alias("n_customers"),
        F.sum("sales_amount").cast("decimal(28,6)").alias("sales_amount"))


# --- product and fact reports ----------------------------------------------------------

def product_totals(sales: DataFrame) -> DataFrame:
    """Total sales amount per product over all loaded sales."""
    return sales.groupBy("product_id").agg(F.sum("sales_amount").alias("sales_amount"))


def top_products(totals: DataFrame, k: int = 5) -> DataFrame:
    """Products whose totals are among the k highest distinct totals, ties included."""
    return top_k_dense(totals, "sales_amount", k).select("product_id", "sales_amount")


def product_sales(fact: DataFrame) -> DataFrame:
    """Average ordered quantity per product, rounded half away from zero to six places."""
    return (fact.groupBy("product_id")
            .agg(F.sum("quantity").alias("q"), F.count("quantity").alias("n"))
            .select("product_id", exact_mean(F.col("q"), F.col("n"), AVERAGE_QUANTITY)
                    .alias("average_order_quantity")))


def order_count(fact: DataFrame) -> DataFrame:
    """Number of fact lines with an order id (not a distinct count)."""
    return fact.agg(F.count("order_id").alias("order_count"))


def customer_quantity(fact: DataFrame) -> DataFrame:
    """Total quantity per customer, sorted by customer id with the NULL group first."""
    return (fact.groupBy("customer_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.col("customer_id").asc_nulls_first()))


def latest_order_date(fact: DataFrame) -> DataFrame:
    """The greatest order date in the fact (NULL when there is none)."""
    return fact.agg(F.max("order_date").alias("latest_order_date"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Lines, distinct orders, quantity and amount per fact month (undated rows included)."""
    return sales.groupBy("part_year", "part_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"))


def customer_order_span(fact: DataFrame) -> DataFrame:
    """First and last order day, distinct orders and lines per customer."""
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines")))


def order_totals(sales: DataFrame) -> DataFrame:
    """Per order: lines, units, amount, and its customer and day when the lines agree."""
    def agreed(c: str):
        return F.when(F.min(c) == F.max(c), F.min(c))

    return (sales.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        agreed("customer_id").alias("customer_id"),
        agreed("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount")))


def top_products_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best products by amount in each fact month, ties included."""
    monthly = (sales.where(F.col("part_year").isNotNull() & F.col("part_month").isNotNull())
               .groupBy("part_year", "part_month", "product_id")
               .agg(F.sum("sales_amount").alias("sales_amount")))
    ranked = top_k_dense_per_group(monthly, ["part_year", "part_month"], "sales_amount", k, "month_rank")
    return ranked.select("part_year", "part_month", "product_id", "sales_amount",
                         F.col("month_rank").cast("int").alias("month_rank"))


CUBE_COLUMNS = ["part_year", "part_month", "product_id", "city"]
# Sort orders whose beginnings are the twelve levels: rows of one level are neighbours in one of them.
CUBE_ORDERS = [CUBE_COLUMNS, ["city", "part_year", "part_month"], ["product_id", "city", "part_year"],
               ["part_year", "product_id"]]


def _cube_levels() -> list[tuple[str, ...]]:
    """The columns of each level: all, year or month, by product or not, by city or not."""
    periods = [(), ("part_year",), ("part_year", "part_month")]
    return [(*period, *product, *city) for period in periods for product in ((), ("product_id",))
            for city in ((), ("city",))]


def _counted_once(placed: DataFrame, key: str, name: str) -> DataFrame:
    """Per month, product and city, how many ids each level counts there (``name`` and the level's number).

    A level counts an id in the first of the rows that the id has in one of its groups, so the
    numbers can be added up, and ids are not repeated for every level.
    """
    ids = placed.where(F.col(key).isNotNull()).select(key, *CUBE_COLUMNS).distinct()
    first = {}
    for order in CUBE_ORDERS:
        rows = Window.partitionBy(key).orderBy(*order)
        opens = F.lag(key).over(rows).isNull()
        first.setdefault(frozenset(), opens)
        for n, column in enumerate(order, start=1):
            opens = opens | ~F.col(column).eqNullSafe(F.lag(column).over(rows))
            first.setdefault(frozenset(order[:n]), opens)
    marks = {f"{name}{i}": first[frozenset(level)].cast("int") for i, level in enumerate(_cube_levels())}
    return ids.select(*CUBE_COLUMNS, *[mark.alias(m) for m, mark in marks.items()]).groupBy(*CUBE_COLUMNS).agg(
        *[F.sum(m).alias(m) for m in marks])


def sales_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals of all periods (all, year, month), by product or not, by customer city or not.

    Everything is first reduced to one row per month, product and city; only those rows are
    repeated for the twelve levels.
    """
    levels = _cube_levels()
    places = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id"), "city")
    lines = sales.groupBy("part_year", "part_month", "product_id", "customer_id", "order_id").agg(
        F.count("*").alias("n_rows"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"))
    placed = lines.join(places, "customer_id", "left")
    measures = {"n_rows": "long", "n_orders": "long", "n_customers": "long", "quantity": "long",
                "sales_amount": "decimal(28,6)"}
    sums = placed.groupBy(*CUBE_COLUMNS).agg(*[F.sum(m).alias(m) for m in ("n_rows", "quantity", "sales_amount")])
    parts = sums.unionByName(_counted_once(placed, "order_id", "n_orders"), allowMissingColumns=True).unionByName(
        _counted_once(placed, "customer_id", "n_customers"), allowMissingColumns=True)
    cells = parts.groupBy(*CUBE_COLUMNS).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in CUBE_COLUMNS])

    def at_level(i: int, level: tuple[str, ...]) -> Column:
        used = [F.when(F.lit(c in level), F.col(c)).alias(c) for c in CUBE_COLUMNS]
        return F.struct(F.lit(i).alias("level"), *used, "n_rows", F.coalesce(f"n_orders{i}", F.lit(0)).alias("n_orders"),
                        F.coalesce(f"n_customers{i}", F.lit(0)).alias("n_customers"), "quantity", "sales_amount")

    totals = cells.select(F.inline(F.array(*[at_level(i, level) for i, level in enumerate(levels)]))).groupBy(
        "level", *CUBE_COLUMNS).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures.items()])

    def uses(column: str) -> Column:
        return F.col("level").isin([i for i, level in enumerate(levels) if column in level])

    return totals.select(
        F.when(uses("part_month"), "month").when(uses("part_year"), "year").otherwise("all").alias("period_level"),
        uses("product_id").alias("by_product"), uses("city").alias("by_city"), *CUBE_COLUMNS, *measures)


# --- sketches ------------------------------------------------------------------------

def approx_customers_per_product(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per product (HyperLogLog++)."""
    return fact.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_monthly_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per fact month (HyperLogLog++)."""
    return fact.groupBy("part_year", "part_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def sales_amount_quantiles(sales: DataFrame, quantiles: list[float] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the per-line amount; each value is an input value.

    The rank error is at most n / ``accuracy``.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = sales.where(F.col("sales_amount").isNotNull()).agg(
        F.percentile_approx(F.col("sales_amount").cast("double"), qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), F.col("value").cast("double").alias("value"))
