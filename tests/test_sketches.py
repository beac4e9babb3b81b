"""Approximate queries against exact brute-force answers on the sample folder."""

import math

from pyspark.sql import functions as F

from ledgerline import queries as q


def test_approx_distinct_customers_within_ten_percent(spark, small_folder):
    fact = q.sales_fact(spark, small_folder)
    for approx, keys in ((q.approx_customers_per_product(spark, small_folder), ["product_id"]),
                         (q.approx_monthly_customers(spark, small_folder), ["part_year", "part_month"])):
        exact = fact.groupBy(*keys).agg(F.countDistinct("customer_id").alias("exact"))
        rows = approx.join(exact, [F.coalesce(approx[k], F.lit(-1)) == F.coalesce(exact[k], F.lit(-1))
                                   for k in keys], "full_outer").collect()
        assert len(rows) == exact.count() == approx.count()
        for r in rows:
            if r.exact == 0:
                assert r.approx_customers == 0
            else:
                assert abs(r.approx_customers - r.exact) <= 0.1 * r.exact


def test_quantiles_are_input_values_within_rank_error(spark, small_folder):
    values = sorted(float(r[0]) for r in q.sales_view(spark, small_folder)
                    .where("sales_amount IS NOT NULL").select("sales_amount").collect())
    n = len(values)
    got = {r.q: r.value for r in q.sales_amount_quantiles(spark, small_folder).collect()}
    assert sorted(got) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for quantile, value in got.items():
        assert value in set(values)
        first = values.index(value) + 1
        last = n - values[::-1].index(value)
        target = quantile * n
        distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert distance <= math.ceil(0.01 * n)


def test_late_line_age_against_brute_force(spark, small_folder):
    late = q.late_sales_rows(spark, small_folder).collect()
    by_file = {}
    for r in late:
        by_file.setdefault(r.file_id, []).append(None if r.order_date is None else (r.watermark - r.order_date).days)
    got = {r.file_id: r for r in q.late_line_age(spark, small_folder).collect()}
    assert sorted(got) == sorted(by_file)
    for file_id, ages in by_file.items():
        dated = sorted(a for a in ages if a is not None)
        row = got[file_id]
        assert row.late_lines == len(ages) and row.undated == len(ages) - len(dated)
        if dated:
            assert (row.min_days, row.max_days) == (dated[0], dated[-1])
            rank = dated.index(row.median_days) + 1
            assert abs(rank - 0.5 * len(dated)) <= max(1, 0.01 * len(dated)) + dated.count(row.median_days)
