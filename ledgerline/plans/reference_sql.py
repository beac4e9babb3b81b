"""Reference SQL for the queries, in DuckDB's dialect.

These statements restate what each query returns in plain SQL over the raw
tables (registered as views under their own names), so a test can run them in
DuckDB and compare with the Spark plans.  They are written independently of
the plans: the sales watermark is replayed run by run with a recursive CTE,
and JSON is read with DuckDB's own JSON functions and explicit type checks.

Columns that carry the load instant (``lh_created_date`` and, for rows written
more than once, ``lh_updated_date``) cannot be restated and are left out of
comparisons by the tests.
"""

TYPED_CONFIG_CTE = """
typed_config AS (
  SELECT config_key, project, source, source_type, source_desc, source_file_name, source_format,
         index_if_excel, endpoint_if_api, api_qry_parm, source_query_if_db, data_nature,
         adls_storage_account, adls_container, adls_inbound_path, adls_path,
         bronze_nb, silver_nb, gold_nb, target_schema, target_table,
         CASE WHEN regexp_full_match(last_load_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(last_load_date, '%Y-%m-%d') AS DATE) END AS last_load_date,
         CASE WHEN lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(is_active)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS created_date,
         CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(updated_date, '%Y-%m-%d') AS DATE) END AS updated_date
  FROM feed_config)"""

TYPED_FEED_CONFIG_SQL = "WITH " + TYPED_CONFIG_CTE + "\nSELECT * FROM typed_config"

STAGE_CONFIG_LOOKUP_SQL = "WITH " + TYPED_CONFIG_CTE + """,
stages AS (
  SELECT bronze_nb AS stage_name, 'bronze' AS zone, config_key, coalesce(is_active, false) AS active FROM typed_config
  UNION ALL SELECT silver_nb, 'silver', config_key, coalesce(is_active, false) FROM typed_config
  UNION ALL SELECT gold_nb, 'gold', config_key, coalesce(is_active, false) FROM typed_config)
SELECT stage_name, zone,
       CAST(CASE WHEN count(*) FILTER (WHERE active) = 1 THEN max(config_key) FILTER (WHERE active) END AS INTEGER)
         AS config_key,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS n_active,
       CASE WHEN count(*) FILTER (WHERE active) = 1 THEN 'ok'
            WHEN count(*) FILTER (WHERE active) = 0 THEN 'missing' ELSE 'ambiguous' END AS status
FROM stages WHERE stage_name IS NOT NULL GROUP BY stage_name, zone"""

DELIVERY_SCHEMA_REPORT_SQL = """
WITH contract AS (SELECT header AS ch, types AS ct FROM delivery_contract WHERE feed = 'sales')
SELECT f.file_id, f.file_name,
       coalesce(f.header = c.ch AND f.types = c.ct, false) AS conforms,
       list_filter(c.ch, lambda x: NOT list_contains(f.header, x)) AS missing_columns,
       list_filter(f.header, lambda x: NOT list_contains(c.ch, x)) AS extra_columns,
       list_transform(
         list_filter(list_zip(c.ch, c.ct),
                     lambda p: list_position(f.header, p[1]) IS NOT NULL
                          AND coalesce(f.types[list_position(f.header, p[1])] <> p[2], true)),
         lambda p: p[1]) AS retyped_columns
FROM sale_files f, contract c"""

# Accepted lines, the runs replayed one after another, and the loaded fact.
SALES_CTES = TYPED_CONFIG_CTE + """,
contract AS (SELECT header AS ch, types AS ct FROM delivery_contract WHERE feed = 'sales'),
verdicts AS (
  SELECT f.file_id, f.file_name, CAST(timezone('UTC', f.delivered_at) AS DATE) AS delivered_day,
         coalesce(f.header = c.ch AND f.types = c.ct, false) AS conforms
  FROM sale_files f, contract c),
start_wm AS (SELECT max(last_load_date) AS w0 FROM typed_config WHERE source = 'sales' AND is_active),
accepted AS (
  SELECT r.*, v.delivered_day AS run_day FROM sale_rows r JOIN verdicts v USING (file_id) WHERE v.conforms),
days AS (SELECT run_day, row_number() OVER (ORDER BY run_day) AS i FROM (SELECT DISTINCT run_day FROM accepted)),
replay(i, run_day, w_before, w_after) AS (
  SELECT d.i, d.run_day, s.w0,
         greatest(s.w0, (SELECT max(a.order_date) FROM accepted a
                         WHERE a.run_day = d.run_day AND (s.w0 IS NULL OR a.order_date > s.w0)))
  FROM days d, start_wm s WHERE d.i = 1
  UNION ALL
  SELECT d.i, d.run_day, r.w_after,
         greatest(r.w_after, (SELECT max(a.order_date) FROM accepted a
                              WHERE a.run_day = d.run_day AND (r.w_after IS NULL OR a.order_date > r.w_after)))
  FROM replay r JOIN days d ON d.i = r.i + 1),
classified AS (
  SELECT a.*, r.w_before AS watermark,
         coalesce(r.w_before IS NULL OR a.order_date > r.w_before, false) AS loaded
  FROM accepted a JOIN replay r USING (run_day)),
fact AS (
  SELECT order_id, customer_id, product_id, quantity, price, order_date,
         CAST(year(order_date) AS INTEGER) AS part_year, CAST(month(order_date) AS INTEGER) AS part_month
  FROM classified WHERE loaded),
sales_amounts AS (
  SELECT *, CAST(CAST(price * quantity AS VARCHAR) AS DECIMAL(18,6)) AS sales_amount FROM fact)"""

# Customer pages read with DuckDB's JSON functions; wrong JSON types read as NULL.
CUSTOMER_CTES = """
pages AS (
  SELECT response_id, fetched_at, body FROM customer_responses
  WHERE status_code = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
elements AS (
  SELECT response_id, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS o
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM pages)),
records AS (
  SELECT response_id, CAST(pos AS INTEGER) AS position, fetched_at,
    CASE WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(o, '$.name') = 'VARCHAR' THEN json_extract_string(o, '$.name') END AS name,
    CASE WHEN json_type(o, '$.username') = 'VARCHAR' THEN json_extract_string(o, '$.username') END AS username,
    CASE WHEN json_type(o, '$.email') = 'VARCHAR' THEN json_extract_string(o, '$.email') END AS email,
    CASE WHEN json_type(o, '$.address.city') = 'VARCHAR' THEN json_extract_string(o, '$.address.city') END AS city,
    CASE WHEN json_type(o, '$.address.geo.lat') = 'VARCHAR' THEN json_extract_string(o, '$.address.geo.lat') END AS lat,
    CASE WHEN json_type(o, '$.address.geo.lng') = 'VARCHAR' THEN json_extract_string(o, '$.address.geo.lng') END AS lng,
    CASE WHEN json_type(o, '$.address.street') = 'VARCHAR' THEN json_extract_string(o, '$.address.street') END AS street,
    CASE WHEN json_type(o, '$.address.suite') = 'VARCHAR' THEN json_extract_string(o, '$.address.suite') END AS suite,
    CASE WHEN json_type(o, '$.phone') = 'VARCHAR' THEN json_extract_string(o, '$.phone') END AS phone,
    CASE WHEN json_type(o, '$.website') = 'VARCHAR' THEN json_extract_string(o, '$.website') END AS website,
    CASE WHEN json_type(o, '$.company.name') = 'VARCHAR' THEN json_extract_string(o, '$.company.name') END AS company_name,
    CASE WHEN json_type(o, '$.company.bs') = 'VARCHAR' THEN json_extract_string(o, '$.company.bs') END AS company_bs,
    CASE WHEN json_type(o, '$.company.catchPhrase') = 'VARCHAR'
         THEN json_extract_string(o, '$.company.catchPhrase') END AS company_catch_phrase
  FROM elements WHERE json_type(o) = 'OBJECT'),
checked AS (SELECT *, coalesce(contains(email, '@'), false) AS passes FROM records),
customer_dim AS (
  SELECT id, name, username, email, city, lat, lng, street, suite, phone, website,
         company_name, company_bs, company_catch_phrase
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
        FROM checked WHERE passes AND id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT id, name, username, email, city, lat, lng, street, suite, phone, website,
         company_name, company_bs, company_catch_phrase
  FROM checked WHERE passes AND id IS NULL)"""

# Weather responses: one row per condition, then each customer's latest usable response.
WEATHER_CTES = """
wobjects AS (
  SELECT response_id, customer_id, fetched_at, body FROM weather_responses
  WHERE status_code = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'),
conditions AS (
  SELECT response_id, customer_id, fetched_at, CAST(pos AS INTEGER) AS condition_pos,
    CASE WHEN json_type(body, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.coord.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(body, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.coord.lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(body, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS temp,
    CASE WHEN json_type(body, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.main.humidity') AS BIGINT) END AS humidity,
    CASE WHEN json_type(body, '$.weather[' || pos || '].description') = 'VARCHAR'
         THEN json_extract_string(body, '$.weather[' || pos || '].description') END AS weather_description_long,
    CASE WHEN json_type(body, '$.weather[' || pos || '].main') = 'VARCHAR'
         THEN json_extract_string(body, '$.weather[' || pos || '].main') END AS weather_description,
    CASE WHEN json_type(body, '$.sys.sunrise') IN ('BIGINT', 'UBIGINT')
         THEN timezone('UTC', to_timestamp(CAST(json_extract(body, '$.sys.sunrise') AS BIGINT))) END AS sunrise_time,
    CASE WHEN json_type(body, '$.sys.sunset') IN ('BIGINT', 'UBIGINT')
         THEN timezone('UTC', to_timestamp(CAST(json_extract(body, '$.sys.sunset') AS BIGINT))) END AS sunset_time
  FROM (SELECT *, unnest(range(CASE WHEN json_type(body, '$.weather') = 'ARRAY'
                                    THEN CAST(json_array_length(body, '$.weather') AS BIGINT) ELSE 0 END)) AS pos
        FROM wobjects)),
latest_usable AS (
  SELECT customer_id, response_id FROM (
    SELECT customer_id, response_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM conditions WHERE condition_pos = 0 AND customer_id IS NOT NULL) WHERE rn = 1),
weather_dim AS (
  SELECT c.customer_id, lat, lon, temp, humidity, weather_description_long, weather_description,
         sunrise_time, sunset_time
  FROM conditions c JOIN latest_usable USING (customer_id, response_id) WHERE c.condition_pos = 0
  UNION ALL
  SELECT customer_id, lat, lon, temp, humidity, weather_description_long, weather_description,
         sunrise_time, sunset_time
  FROM conditions WHERE condition_pos = 0 AND customer_id IS NULL),
customer_weather AS (
  SELECT c.id AS customer_id, c.name, c.email, c.phone, c.city, c.website, c.company_name,
         w.lat AS latitude, w.lon AS longitude, w.temp, w.humidity, w.weather_description,
         w.sunrise_time, w.sunset_time
  FROM customer_dim c JOIN weather_dim w ON c.id = w.customer_id)"""

ALL_CTES = SALES_CTES + "," + CUSTOMER_CTES + "," + WEATHER_CTES + """,
consolidated AS (
  SELECT cw.*, s.quantity, s.price, s.sales_amount
  FROM sales_amounts s JOIN customer_weather cw ON s.customer_id = cw.customer_id),
totals AS (
  SELECT customer_id, name, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
  FROM consolidated GROUP BY customer_id, name)"""


def _with(ctes: str, select: str) -> str:
    return "WITH RECURSIVE " + ctes + "\n" + select


# Rounds an exact integer quotient of micro-units half away from zero.
def _mean_micros(total_micros: str, count: str, target: str) -> str:
    return (f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({total_micros}) * "
            f"((abs({total_micros}) * 2 + {count}) // (2 * {count})) AS DECIMAL(38,0)) "
            f"* CAST(0.000001 AS DECIMAL(7,6)) AS {target}) END")


SALES_BRONZE_SQL = """
WITH contract AS (SELECT header AS ch, types AS ct FROM delivery_contract WHERE feed = 'sales')
SELECT r.* FROM sale_rows r JOIN sale_files f USING (file_id), contract c
WHERE coalesce(f.header = c.ch AND f.types = c.ct, false)"""

SALES_FACT_SQL = _with(SALES_CTES, "SELECT * FROM fact")
SALES_VIEW_SQL = _with(SALES_CTES, "SELECT * FROM sales_amounts")
LATE_SALES_ROWS_SQL = _with(SALES_CTES, """
SELECT file_id, order_id, customer_id, product_id, quantity, price, order_date, watermark,
       CASE WHEN order_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM classified WHERE NOT loaded""")
SALES_LOAD_RECONCILIATION_SQL = _with(SALES_CTES, """
SELECT coalesce(v.file_id, d.file_id) AS file_id, v.file_name, v.delivered_day, v.conforms,
       CAST(coalesce(d.n, 0) AS BIGINT) AS rows_delivered,
       CAST(coalesce(l.n_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(l.n_late, 0) AS BIGINT) AS rows_late,
       CAST(CASE WHEN coalesce(v.conforms, false) THEN 0 ELSE coalesce(d.n, 0) END AS BIGINT) AS rows_rejected
FROM verdicts v
FULL OUTER JOIN (SELECT file_id, count(*) AS n FROM sale_rows GROUP BY file_id) d USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE loaded) AS n_loaded, count(*) FILTER (WHERE NOT loaded) AS n_late
           FROM classified GROUP BY file_id) l ON l.file_id = coalesce(v.file_id, d.file_id)""")
SALES_WATERMARK_SQL = _with(SALES_CTES, """
SELECT config_key, source,
       CASE WHEN source = 'sales' AND coalesce(is_active, false)
            THEN coalesce((SELECT max(order_date) FROM fact), last_load_date)
            ELSE last_load_date END AS last_load_date
FROM typed_config""")
SALES_SILVER_SQL = _with(SALES_CTES, """
SELECT order_id, customer_id, product_id, quantity, price, order_date,
       CAST(year(order_date) AS INTEGER) AS part_year, CAST(month(order_date) AS INTEGER) AS part_month
FROM accepted, start_wm
WHERE run_day = (SELECT max(CAST(timezone('UTC', delivered_at) AS DATE)) FROM sale_files)
  AND (w0 IS NULL OR order_date > w0)""")

PRODUCT_TOTALS_SQL = _with(SALES_CTES, """
SELECT product_id, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount FROM sales_amounts GROUP BY product_id""")
TOP_PRODUCTS_SQL = _with(SALES_CTES, """,
t AS (SELECT product_id, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount FROM sales_amounts GROUP BY product_id)
SELECT product_id, sales_amount FROM (
  SELECT *, dense_rank() OVER (ORDER BY sales_amount DESC NULLS LAST) AS rk FROM t) WHERE rk <= 5""")
PRODUCT_SALES_SQL = _with(SALES_CTES, """
SELECT product_id, """ + _mean_micros("CAST(sum(quantity) AS HUGEINT) * 1000000", "count(quantity)",
                                       "DECIMAL(15,6)") + """ AS average_order_quantity
FROM fact GROUP BY product_id""")
ORDER_COUNT_SQL = _with(SALES_CTES, "SELECT count(order_id) AS order_count FROM fact")
CUSTOMER_QUANTITY_SQL = _with(SALES_CTES, """
SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact
GROUP BY customer_id ORDER BY customer_id NULLS FIRST""")
LATEST_ORDER_DATE_SQL = _with(SALES_CTES, "SELECT max(order_date) AS latest_order_date FROM fact")
MONTHLY_SALES_SQL = _with(SALES_CTES, """
SELECT part_year, part_month, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM sales_amounts GROUP BY part_year, part_month""")
CUSTOMER_ORDER_SPAN_SQL = _with(SALES_CTES, """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS n_orders, count(*) AS n_lines
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id""")
ORDER_TOTALS_SQL = _with(SALES_CTES, """
SELECT order_id,
       CASE WHEN min(customer_id) = max(customer_id) THEN min(customer_id) END AS customer_id,
       CASE WHEN min(order_date) = max(order_date) THEN min(order_date) END AS order_date,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM sales_amounts WHERE order_id IS NOT NULL GROUP BY order_id""")
TOP_PRODUCTS_PER_MONTH_SQL = _with(SALES_CTES, """,
m AS (SELECT part_year, part_month, product_id, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
      FROM sales_amounts WHERE part_year IS NOT NULL AND part_month IS NOT NULL
      GROUP BY part_year, part_month, product_id)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY part_year, part_month ORDER BY sales_amount DESC NULLS LAST)
                 AS INTEGER) AS month_rank FROM m) WHERE month_rank <= 5""")

DUPLICATE_SALE_LINES_SQL = """
SELECT file_id, order_id, customer_id, product_id, quantity, price, order_date, count(*) AS copies
FROM sale_rows GROUP BY ALL HAVING count(*) > 1"""

RESENT_FILES_SQL = """
WITH lines AS (
  SELECT file_id, order_id, customer_id, product_id, quantity, price, order_date, count(*) AS n
  FROM sale_rows GROUP BY ALL),
sizes AS (SELECT file_id, count(*) AS n_lines, sum(n) AS n_rows FROM lines GROUP BY file_id),
files AS (SELECT f.file_id, f.file_name, f.delivered_at, s.n_lines, s.n_rows FROM sale_files f JOIN sizes s USING (file_id)),
pairs AS (
  SELECT a.file_id, b.file_id AS other FROM files a JOIN files b
    ON a.n_lines = b.n_lines AND a.n_rows = b.n_rows AND a.file_id <> b.file_id),
same AS (
  SELECT p.file_id, p.other FROM pairs p
  JOIN lines x ON x.file_id = p.file_id
  JOIN lines y ON y.file_id = p.other
   AND x.order_id IS NOT DISTINCT FROM y.order_id AND x.customer_id IS NOT DISTINCT FROM y.customer_id
   AND x.product_id IS NOT DISTINCT FROM y.product_id AND x.quantity IS NOT DISTINCT FROM y.quantity
   AND x.price IS NOT DISTINCT FROM y.price AND x.order_date IS NOT DISTINCT FROM y.order_date AND x.n = y.n
  GROUP BY p.file_id, p.other
  HAVING count(*) = (SELECT n_lines FROM files WHERE files.file_id = p.file_id))
SELECT f.file_id, f.file_name,
       (SELECT o.file_id FROM same s JOIN files o ON o.file_id = s.other WHERE s.file_id = f.file_id
        ORDER BY o.delivered_at, o.file_id LIMIT 1) AS original_file_id,
       CAST(f.n_rows AS BIGINT) AS n_rows
FROM files f
WHERE EXISTS (SELECT 1 FROM same s JOIN files o ON o.file_id = s.other WHERE s.file_id = f.file_id
              AND (o.delivered_at < f.delivered_at OR (o.delivered_at = f.delivered_at AND o.file_id < f.file_id)))"""

NORMALIZE_COLUMN_NAMES_SQL = r"""
WITH names AS (
  SELECT file_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position, unnest(header) AS raw_name
  FROM sale_files),
n AS (
  SELECT *, lower(regexp_replace(replace(trim(regexp_replace(raw_name, '[^\pL\p{Nd}_]', ' ', 'g')), ' ', '_'),
                                 '_+', '_', 'g')) AS normalized_name
  FROM names)
SELECT *, count(*) OVER (PARTITION BY file_id, normalized_name) > 1 AS clash FROM n"""

SCRUB_LOG_MESSAGES_SQL = r"""
SELECT project_name, file_name, notebook_name, notebook_path, notebook_status, zone,
       timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, log_message,
       regexp_replace(log_message, '[^a-zA-Z0-9 \n.]', '', 'g') AS clean_message
FROM load_log"""

STAGE_RUN_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM load_log),
flags AS (
  SELECT *, coalesce(lower(trim(notebook_status)) = 'success', false) AS ok,
            coalesce(lower(trim(notebook_status)) = 'fail', false) AS failed,
            CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS secs
  FROM runs)
SELECT notebook_name, zone, count(*) AS runs, count(*) FILTER (WHERE ok) AS successes,
       count(*) FILTER (WHERE failed) AS failures,
       timezone('UTC', max(end_time) FILTER (WHERE ok)) AS last_success_end,
       timezone('UTC', max(start_time) FILTER (WHERE failed)) AS last_failure_start,
       max(secs) AS max_seconds
FROM flags GROUP BY notebook_name, zone"""

INTERRUPTED_LOADS_SQL = """
WITH rows AS (SELECT * FROM load_log WHERE file_name IS NOT NULL),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY start_time DESC, notebook_name DESC) AS rn
                 FROM rows) WHERE rn = 1),
finished AS (
  SELECT DISTINCT file_name FROM rows
  WHERE notebook_name = 'sales_gold' AND coalesce(lower(trim(notebook_status)) = 'success', false))
SELECT file_name, notebook_name AS last_stage, notebook_status AS last_status,
       timezone('UTC', start_time) AS last_start
FROM last
WHERE file_name NOT IN (SELECT file_name FROM finished)
  AND NOT (notebook_name = 'sales_bronze' AND coalesce(lower(trim(notebook_status)) = 'fail', false))"""

CUSTOMER_BRONZE_KEYS_SQL = "WITH " + CUSTOMER_CTES + """
SELECT response_id, position, timezone('UTC', fetched_at) AS fetched_at, id, name, username, email, phone, website
FROM records"""

CUSTOMER_SILVER_SQL = "WITH " + CUSTOMER_CTES + """
SELECT response_id, position, id, name, username, email, city, lat, lng, street, suite, phone, website,
       company_name, company_bs, company_catch_phrase
FROM checked WHERE passes"""

CUSTOMER_QUARANTINE_SQL = "WITH " + CUSTOMER_CTES + """
SELECT response_id, position, id, name, username, email, city, lat, lng, street, suite, phone, website,
       company_name, company_bs, company_catch_phrase, 'bad' AS data_quality, 'email' AS quality_violation
FROM checked WHERE NOT passes"""

CUSTOMER_DIMENSION_SQL = "WITH " + CUSTOMER_CTES + "\nSELECT * FROM customer_dim"

CUSTOMER_QUARANTINE_SUMMARY_SQL = "WITH " + CUSTOMER_CTES + """
SELECT r.fetch_day, r.responses, r.failed_responses,
       coalesce(c.records, 0) AS records, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.quarantined, 0) AS quarantined, coalesce(c.null_ids, 0) AS null_ids
FROM (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, count(*) AS responses,
             count(*) FILTER (WHERE NOT coalesce(status_code = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY', false)) AS failed_responses
      FROM customer_responses GROUP BY ALL) r
LEFT JOIN (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, count(*) AS records,
                  count(*) FILTER (WHERE passes) AS accepted, count(*) FILTER (WHERE NOT passes) AS quarantined,
                  count(*) FILTER (WHERE id IS NULL) AS null_ids
           FROM checked GROUP BY ALL) c USING (fetch_day)"""

WEATHER_REQUESTS_SQL = "WITH " + TYPED_CONFIG_CTE + "," + CUSTOMER_CTES + """,
feed AS (SELECT endpoint_if_api, api_qry_parm FROM typed_config WHERE source = 'weather' AND is_active),
today AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
    FROM checked
    WHERE passes AND id IS NOT NULL
      AND CAST(timezone('UTC', fetched_at) AS DATE) =
          (SELECT max(CAST(timezone('UTC', fetched_at) AS DATE)) FROM customer_responses)) WHERE rn = 1)
SELECT id AS customer_id, lat, lng,
       endpoint_if_api || split_part(api_qry_parm, '%s', 1) || coalesce(lat, 'null')
         || split_part(api_qry_parm, '%s', 2) || coalesce(lng, 'null')
         || split_part(api_qry_parm, '%s', 3) || '' || split_part(api_qry_parm, '%s', 4) AS url
FROM today, feed"""

WEATHER_SILVER_SQL = "WITH " + WEATHER_CTES + """
SELECT response_id, customer_id, condition_pos, lat, lon, temp, humidity, weather_description_long,
       weather_description, sunrise_time, sunset_time
FROM conditions"""

WEATHER_DIMENSION_SQL = "WITH " + WEATHER_CTES + "\nSELECT * FROM weather_dim"

CUSTOMER_CONDITIONS_SQL = "WITH " + WEATHER_CTES + """
SELECT c.customer_id, c.response_id, c.condition_pos, c.weather_description, c.weather_description_long
FROM conditions c JOIN latest_usable USING (customer_id, response_id)"""

WEATHER_FETCH_FAILURES_SQL = "WITH " + WEATHER_CTES + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM weather_responses WHERE customer_id IS NOT NULL) WHERE rn = 1),
judged AS (
  SELECT *, CASE WHEN status_code <> 200 THEN 'http_error'
                 WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'OBJECT' THEN 'unreadable'
                 WHEN NOT EXISTS (SELECT 1 FROM conditions c WHERE c.response_id = latest.response_id) THEN 'empty'
                 ELSE 'ok' END AS outcome
  FROM latest)
SELECT customer_id, response_id, timezone('UTC', fetched_at) AS fetched_at, status_code, outcome,
       customer_id IN (SELECT customer_id FROM weather_dim WHERE customer_id IS NOT NULL) AS has_weather
FROM judged WHERE outcome <> 'ok'"""

WEATHER_REFETCH_LIST_SQL = "WITH " + CUSTOMER_CTES + "," + WEATHER_CTES + """,
last AS (SELECT customer_id, max(fetched_at) AS last_fetch FROM conditions WHERE condition_pos = 0 GROUP BY ALL),
ids AS (SELECT DISTINCT id AS customer_id FROM customer_dim WHERE id IS NOT NULL)
SELECT customer_id, timezone('UTC', last_fetch) AS last_fetch,
       CASE WHEN last_fetch IS NULL THEN 'never' ELSE 'stale' END AS reason
FROM ids LEFT JOIN last USING (customer_id)
WHERE last_fetch IS NULL OR last_fetch < (SELECT max(fetched_at) FROM weather_responses) - INTERVAL 365 DAY"""

CUSTOMER_WEATHER_VIEW_SQL = "WITH " + CUSTOMER_CTES + "," + WEATHER_CTES + "\nSELECT * FROM customer_weather"

POINT_LOOKUP_SQL = "WITH " + CUSTOMER_CTES + "," + WEATHER_CTES + """
SELECT * FROM customer_weather WHERE latitude = CAST(-37.3159 AS DOUBLE) AND longitude = CAST(81.1496 AS DOUBLE)"""

CONSOLIDATED_SALES_SQL = _with(ALL_CTES, "SELECT * FROM consolidated")
CUSTOMER_TOTALS_SQL = _with(ALL_CTES, "SELECT * FROM totals")
CUSTOMER_SALES_SQL = _with(ALL_CTES, """
SELECT customer_id, name, email, phone, city, company_name, website, latitude, longitude, temp, humidity,
       weather_description, sunrise_time, sunset_time, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS total_sales_amount
FROM consolidated GROUP BY ALL""")
TOP_CUSTOMERS_SQL = _with(ALL_CTES, """
SELECT customer_id, name, sales_amount FROM (
  SELECT *, dense_rank() OVER (ORDER BY sales_amount DESC NULLS LAST) AS rk FROM totals) WHERE rk <= 5""")
SALES_RANK_SQL = _with(ALL_CTES, """
SELECT customer_id, name, sales_amount,
       CAST(dense_rank() OVER (ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS sales_rank FROM totals""")
WEATHER_SALES_SQL = _with(ALL_CTES, """
SELECT weather_description, """ + _mean_micros("sum(CAST(sales_amount * 1000000 AS HUGEINT))", "count(sales_amount)",
                                           "DECIMAL(18,6)") + """ AS avg_sales_amount
FROM consolidated GROUP BY weather_description""")
CITY_SALES_SQL = _with(ALL_CTES, """
SELECT city, count(DISTINCT customer_id) AS n_customers, count(*) AS n_rows,
       CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM consolidated GROUP BY city""")
PRODUCT_WEATHER_SALES_SQL = _with(ALL_CTES, """
SELECT s.product_id, cw.weather_description, count(*) AS n_rows, CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(sum(s.sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM sales_amounts s JOIN customer_weather cw ON s.customer_id = cw.customer_id
GROUP BY s.product_id, cw.weather_description""")
TOP_CUSTOMERS_PER_CITY_SQL = _with(ALL_CTES, """,
cs AS (SELECT customer_id, name, city, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
       FROM consolidated GROUP BY customer_id, name, city)
SELECT * FROM (
  SELECT city, customer_id, name, sales_amount,
         CAST(dense_rank() OVER (PARTITION BY city ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS city_rank
  FROM cs) WHERE city_rank <= 5""")
UNMATCHED_SALES_SQL = _with(ALL_CTES, """,
quarantined_ids AS (SELECT DISTINCT id FROM checked WHERE NOT passes AND id IS NOT NULL),
missing AS (
  SELECT s.*, CASE WHEN s.customer_id IS NULL THEN 'no_customer_id'
                   WHEN s.customer_id IN (SELECT id FROM customer_dim WHERE id IS NOT NULL) THEN 'no_weather'
                   WHEN s.customer_id IN (SELECT id FROM quarantined_ids) THEN 'rejected_customer'
                   ELSE 'unknown_customer' END AS reason
  FROM sales_amounts s
  WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM customer_weather))
SELECT reason, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM missing GROUP BY reason""")

FILE_LOAD_LATENCY_SQL = """
WITH per_file AS (
  SELECT file_name,
         min(end_time) FILTER (WHERE notebook_name = 'sales_gold'
                               AND coalesce(lower(trim(notebook_status)) = 'success', false)) AS loaded_at,
         bool_or(notebook_name = 'sales_bronze' AND coalesce(lower(trim(notebook_status)) = 'fail', false))
           AS bronze_failed
  FROM load_log WHERE file_name IS NOT NULL GROUP BY file_name)
SELECT f.file_id, f.file_name, timezone('UTC', f.delivered_at) AS delivered_at,
       timezone('UTC', p.loaded_at) AS loaded_at,
       round((epoch_us(p.loaded_at) - epoch_us(f.delivered_at)) / 3600000000.0, 3) AS hours_to_gold,
       CASE WHEN p.loaded_at IS NOT NULL THEN 'loaded' WHEN coalesce(p.bronze_failed, false) THEN 'rejected'
            ELSE 'pending' END AS status
FROM sale_files f LEFT JOIN per_file p USING (file_name)"""

CUSTOMER_CHANGES_SQL = "WITH " + CUSTOMER_CTES + """,
last_on_page AS (
  SELECT * FROM checked WHERE passes AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, response_id ORDER BY position DESC) = 1),
ordered AS (
  SELECT *, row_number() OVER w AS step,
         lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
         lag(website) OVER w AS p_website, lag(company_name) OVER w AS p_company_name, lag(city) OVER w AS p_city
  FROM last_on_page
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id)),
diffs AS (
  SELECT id, response_id, fetched_at, 'name' AS field, p_name AS old_value, name AS new_value, step FROM ordered
  UNION ALL SELECT id, response_id, fetched_at, 'email', p_email, email, step FROM ordered
  UNION ALL SELECT id, response_id, fetched_at, 'phone', p_phone, phone, step FROM ordered
  UNION ALL SELECT id, response_id, fetched_at, 'website', p_website, website, step FROM ordered
  UNION ALL SELECT id, response_id, fetched_at, 'company_name', p_company_name, company_name, step FROM ordered
  UNION ALL SELECT id, response_id, fetched_at, 'city', p_city, city, step FROM ordered)
SELECT id AS customer_id, response_id, timezone('UTC', fetched_at) AS fetched_at, field, old_value, new_value
FROM diffs WHERE step > 1 AND old_value IS DISTINCT FROM new_value"""

WEATHER_CONDITION_MIX_SQL = "WITH " + WEATHER_CTES + """,
per_response AS (
  SELECT response_id, any_value(CAST(timezone('UTC', fetched_at) AS DATE)) AS fetch_day,
         any_value(customer_id) AS customer_id,
         max(weather_description) FILTER (WHERE condition_pos = 0) AS weather_description,
         count(*) AS n_conditions
  FROM conditions GROUP BY response_id),
mix AS (
  SELECT fetch_day, weather_description, count(*) AS n_responses, count(DISTINCT customer_id) AS n_customers,
         count(*) FILTER (WHERE n_conditions > 1) AS n_with_several
  FROM per_response GROUP BY fetch_day, weather_description)
SELECT *, round(n_responses / sum(n_responses) OVER (PARTITION BY fetch_day), 6) AS share FROM mix"""

WATERMARK_HISTORY_SQL = _with(SALES_CTES, """
, counted AS (
SELECT v.delivered_day AS run_day, r.w_before, r.w_after,
       count(*) FILTER (WHERE v.conforms AND (r.w_before IS NULL OR s.order_date > r.w_before)) AS rows_loaded,
       count(*) FILTER (WHERE v.conforms AND NOT (r.w_before IS NULL OR coalesce(s.order_date > r.w_before, false)))
         AS rows_late,
       count(*) FILTER (WHERE NOT v.conforms) AS rows_rejected
FROM sale_rows s JOIN verdicts v USING (file_id) LEFT JOIN replay r ON r.run_day = v.delivered_day
GROUP BY v.delivered_day, r.w_before, r.w_after),
filled AS (
SELECT d.*, coalesce(d.w_before, (SELECT max(p.w_after) FROM replay p WHERE p.run_day < d.run_day),
                     (SELECT min(n.w_before) FROM replay n WHERE n.run_day > d.run_day)) AS in_force
FROM counted d)
SELECT run_day, in_force AS watermark_before, coalesce(w_after, in_force) AS watermark_after,
       rows_loaded, rows_late, rows_rejected
FROM filled""")

REPEAT_CUSTOMERS_SQL = _with(SALES_CTES, """
, bought AS (SELECT DISTINCT date_trunc('month', order_date)::date AS month, customer_id
             FROM fact WHERE order_date IS NOT NULL)
SELECT year(b.month)::int AS part_year, month(b.month)::int AS part_month, count(b.customer_id) AS n_customers,
       count(p.customer_id) AS repeat_customers
FROM bought b LEFT JOIN bought p ON p.customer_id = b.customer_id AND p.month = (b.month - INTERVAL 1 MONTH)::date
GROUP BY b.month""")

PRODUCT_CITY_SALES_SQL = _with(ALL_CTES, """
SELECT s.product_id, cw.city, count(*) AS n_rows, CAST(sum(s.sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM sales_amounts s JOIN customer_weather cw ON s.customer_id = cw.customer_id
GROUP BY s.product_id, cw.city""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(SALES_CTES, """
, held AS (SELECT DISTINCT order_id, product_id FROM fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id""")

SALES_CUBE_SQL = _with(ALL_CTES, """
, placed AS (SELECT s.*, c.city FROM sales_amounts s LEFT JOIN customer_dim c ON s.customer_id = c.id)
SELECT CASE WHEN grouping(part_year) = 1 THEN 'all' WHEN grouping(part_month) = 1 THEN 'year' ELSE 'month' END
         AS period_level,
       grouping(product_id) = 0 AS by_product, grouping(city) = 0 AS by_city, part_year, part_month, product_id, city,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(28,6)) AS sales_amount
FROM placed
GROUP BY GROUPING SETS ((), (part_year), (part_year, part_month), (product_id), (part_year, product_id),
  (part_year, part_month, product_id), (city), (part_year, city), (part_year, part_month, city), (product_id, city),
  (part_year, product_id, city), (part_year, part_month, product_id, city))
HAVING count(*) > 0""")

# The version in force is the last record of its day: only records that change something have a number.
SALES_WITH_CUSTOMER_VERSION_SQL = _with(ALL_CTES, """
, records_held AS (
  SELECT id, fetched_at, response_id, email, phone, city, company_name,
         {'a': name, 'b': username, 'c': email, 'd': city, 'e': lat, 'f': lng, 'g': street, 'h': suite, 'i': phone,
          'j': website, 'k': company_name, 'l': company_bs, 'm': company_catch_phrase} AS held
  FROM checked WHERE passes AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, response_id ORDER BY position DESC) = 1),
changes AS (
  SELECT *, row_number() OVER w = 1 OR held IS DISTINCT FROM lag(held) OVER w AS opens
  FROM records_held WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id)),
numbered AS (
  SELECT *, CAST(sum(opens::int) OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS INTEGER) AS version,
         CAST(fetched_at AS DATE) AS day FROM changes),
daily AS (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY version DESC, opens DESC) = 1)
SELECT s.order_id, s.customer_id, s.product_id, s.order_date, s.sales_amount,
       d.version, d.email, d.phone, d.city, d.company_name
FROM sales_amounts s ASOF LEFT JOIN daily d ON s.customer_id = d.id AND s.order_date >= d.day""")

# Query name -> reference SQL.
REFERENCE_SQL = {
    "typed_feed_config": TYPED_FEED_CONFIG_SQL,
    "stage_config_lookup": STAGE_CONFIG_LOOKUP_SQL,
    "delivery_schema_report": DELIVERY_SCHEMA_REPORT_SQL,
    "sales_bronze": SALES_BRONZE_SQL,
    "sales_silver": SALES_SILVER_SQL,
    "sales_fact": SALES_FACT_SQL,
    "sales_view": SALES_VIEW_SQL,
    "late_sales_rows": LATE_SALES_ROWS_SQL,
    "sales_load_reconciliation": SALES_LOAD_RECONCILIATION_SQL,
    "sales_watermark": SALES_WATERMARK_SQL,
    "duplicate_sale_lines": DUPLICATE_SALE_LINES_SQL,
    "resent_files": RESENT_FILES_SQL,
    "normalize_column_names": NORMALIZE_COLUMN_NAMES_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_sales": PRODUCT_SALES_SQL,
    "order_count": ORDER_COUNT_SQL,
    "customer_quantity": CUSTOMER_QUANTITY_SQL,
    "latest_order_date": LATEST_ORDER_DATE_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "customer_order_span": CUSTOMER_ORDER_SPAN_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "top_products_per_month": TOP_PRODUCTS_PER_MONTH_SQL,
    "scrub_log_messages": SCRUB_LOG_MESSAGES_SQL,
    "stage_run_summary": STAGE_RUN_SUMMARY_SQL,
    "interrupted_loads": INTERRUPTED_LOADS_SQL,
    "customer_silver": CUSTOMER_SILVER_SQL,
    "customer_quarantine": CUSTOMER_QUARANTINE_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "customer_quarantine_summary": CUSTOMER_QUARANTINE_SUMMARY_SQL,
    "weather_requests": WEATHER_REQUESTS_SQL,
    "weather_silver": WEATHER_SILVER_SQL,
    "weather_dimension": WEATHER_DIMENSION_SQL,
    "customer_conditions": CUSTOMER_CONDITIONS_SQL,
    "weather_fetch_failures": WEATHER_FETCH_FAILURES_SQL,
    "weather_refetch_list": WEATHER_REFETCH_LIST_SQL,
    "customer_weather_view": CUSTOMER_WEATHER_VIEW_SQL,
    "point_lookup": POINT_LOOKUP_SQL,
    "consolidated_sales": CONSOLIDATED_SALES_SQL,
    "customer_totals": CUSTOMER_TOTALS_SQL,
    "customer_sales": CUSTOMER_SALES_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "sales_rank": SALES_RANK_SQL,
    "weather_sales": WEATHER_SALES_SQL,
    "city_sales": CITY_SALES_SQL,
    "product_weather_sales": PRODUCT_WEATHER_SALES_SQL,
    "top_customers_per_city": TOP_CUSTOMERS_PER_CITY_SQL,
    "unmatched_sales": UNMATCHED_SALES_SQL,
    "file_load_latency": FILE_LOAD_LATENCY_SQL,
    "customer_changes": CUSTOMER_CHANGES_SQL,
    "weather_condition_mix": WEATHER_CONDITION_MIX_SQL,
    "watermark_history": WATERMARK_HISTORY_SQL,
    "product_city_sales": PRODUCT_CITY_SALES_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "sales_with_customer_version": SALES_WITH_CUSTOMER_VERSION_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
}
