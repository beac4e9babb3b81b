"""Small input tables built in the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

SALE_ROWS = ("file_id long, order_id long, customer_id long, product_id long, quantity int, price double, "
             "order_date date")
SALE_FILES = "file_id long, file_name string, delivered_at timestamp, header array<string>, types array<string>"
CONTRACT_HEADER = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
CONTRACT_TYPES = ["bigint", "bigint", "bigint", "int", "double", "date"]
RESPONSES = "response_id long, request_url string, fetched_at timestamp, status_code int, body string"
WEATHER = "response_id long, customer_id long, fetched_at timestamp, status_code int, body string"

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def customer(cid, email, name=None, city="Town", lat="1.0", lng="2.0"):
    """A made-up customer object as the customer API would send it."""
    return {"id": cid, "name": name or f"Customer {cid}", "username": f"user{cid}", "email": email,
            "address": {"street": "Main St", "suite": "1", "city": city, "zipcode": "000",
                        "geo": {"lat": lat, "lng": lng}},
            "phone": "555", "website": "example.test",
            "company": {"name": f"Company {cid}", "catchPhrase": "phrase", "bs": "bs"}}


def weather_body(conditions, lat=1.0, lon=2.0, temp=280.5, humidity=50, sunrise=1700000000, sunset=1700040000):
    """A made-up weather API answer with the given condition names."""
    return json.dumps({"coord": {"lon": lon, "lat": lat},
                       "weather": [{"id": 1, "main": c, "description": c.lower(), "icon": "x"} for c in conditions],
                       "main": {"temp": temp, "humidity": humidity},
                       "sys": {"sunrise": sunrise, "sunset": sunset}, "name": "made up"})


def golden(spark: SparkSession):
    """The six-sale example: five customers, three products, one delivered file."""
    rows = [(1, 1, 1, 10, 2, 10.50, d("2023-11-30")), (1, 2, 1, 11, 1, 4.00, d("2023-12-01")),
            (1, 3, 2, 10, 5, 5.00, d("2023-12-02")), (1, 4, 3, 12, 3, 2.00, d("2024-01-15")),
            (1, 5, 4, 11, 4, 1.25, d("2024-01-16")), (1, 6, 5, 10, 1, 8.00, d("2024-01-17"))]
    files = [(1, "sales_1.csv", ts(2024, 1, 20, 3), CONTRACT_HEADER, CONTRACT_TYPES)]
    page = [customer(1, "a@x.test"), customer(2, "b@x.test"), customer(3, "no-at-sign"),
            customer(4, "d@x.test"), customer(5, "e@x.test")]
    responses = [(1, "https://api.test/customers?page=1", ts(2024, 1, 18, 5), 200, json.dumps(page))]
    weather = [(11, 1, ts(2024, 1, 19), 200, weather_body(["Rain"])),
               (12, 2, ts(2024, 1, 19), 200, weather_body(["Clear"])),
               (14, 4, ts(2024, 1, 19), 500, None),
               (15, 5, ts(2024, 1, 19), 200, weather_body(["Rain", "Mist"]))]
    return (spark.createDataFrame(rows, SALE_ROWS), spark.createDataFrame(files, SALE_FILES),
            spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(weather, WEATHER))
