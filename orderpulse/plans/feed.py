"""Jobs over the raw order feed (the ``order_messages`` table).

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.  Jobs whose result is a stored table write
it under the session's checkpoint folder and return the written copy, so the
returned plan starts at that table instead of re-parsing the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import affinity, approx, audit, cleansing, demand, samples
from orderpulse.session import fresh_folder
from orderpulse.sources import tables


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.clean_orders(tables.raw_lines(spark, folder))


def write_and_read(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder and return a reader of it."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects, written to their own table and read back."""
    return write_and_read(cleansing.rejected_orders(tables.raw_lines(spark, folder)), "rejected_orders")


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.decode_orders(tables.raw_lines(spark, folder))


def required_fields_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.required_fields_filter(tables.raw_lines(spark, folder))


def normalize_food(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.normalize_food(tables.raw_lines(spark, folder))


def coerce_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.coerce_ids(tables.raw_lines(spark, folder))


def default_location(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.default_location(tables.raw_lines(spark, folder))


def food_trends(spark: SparkSession, folder: str) -> DataFrame:
    return demand.food_trends(_clean(spark, folder))


def restaurant_load(spark: SparkSession, folder: str) -> DataFrame:
    return demand.restaurant_load(_clean(spark, folder))


def city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.city_demand(_clean(spark, folder))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The newest clean order per id, written as the latest_orders table."""
    return write_and_read(demand.latest_orders(_clean(spark, folder)), "latest_orders")


def running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals over the clean orders, written once as a compact table.

    Each of the three totals reads its input twice (numbered rows and block
    sizes), so the clean orders are landed first instead of parsing the
    feed six times.
    """
    clean = write_and_read(_clean(spark, folder), "clean_orders")
    return demand.running_counts(clean)


def demand_by_window(spark: SparkSession, folder: str, width: str = "1 minute") -> DataFrame:
    """Clean orders per dish in one-minute windows of arrival time."""
    lines = tables.order_messages(spark, folder).select("seq", "value", "arrived_at")
    checked = cleansing.validated(lines, keep=("arrived_at",))
    clean = checked.where(F.col("reason").isNull()).select("food_item", "arrived_at")
    return demand.demand_by_window(clean, width)


def feed_top_food_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return demand.top_food_by_city(demand.city_demand(_clean(spark, folder)))


def approx_food_trends(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_food_trends(_clean(spark, folder))


def approx_top_food_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_food_per_city(_clean(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.outcome_counts(cleansing.validated(tables.raw_lines(spark, folder)))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.raw_lines(spark, folder)
    return audit.ingest_reconciliation(lines, cleansing.validated(lines))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return audit.repeated_messages(tables.raw_lines(spark, folder))


def first_n_orders(spark: SparkSession, folder: str) -> DataFrame:
    return samples.first_n_orders(tables.raw_lines(spark, folder))


def sample_food_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    return samples.sample_food_counts_sql(tables.raw_lines(spark, folder))


def sample_trending_foods(spark: SparkSession, folder: str) -> DataFrame:
    return samples.sample_trending_foods(tables.raw_lines(spark, folder))


def kitchen_share(spark: SparkSession, folder: str) -> DataFrame:
    return demand.kitchen_share(_clean(spark, folder))


def city_totals(spark: SparkSession, folder: str) -> DataFrame:
    return demand.city_totals(_clean(spark, folder))


def rising_dishes(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_messages(spark, folder).select("seq", "value", "arrived_at")
    checked = cleansing.validated(lines, keep=("arrived_at",)).select("food_item", "reason", "arrived_at")
    return demand.rising_dishes(write_and_read(checked, "arrivals"))


def dish_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Dishes that share customers, from the landed sets of dishes that customers order."""
    checked = cleansing.validated(tables.raw_lines(spark, folder), with_user=True)
    orders = checked.where(F.col("reason").isNull()).select("user_id", "food_item")
    return affinity.dish_affinity(write_and_read(affinity.tastes(orders), "tastes"))


def reject_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_messages(spark, folder).select("seq", "value", "topic_partition")
    return audit.reject_rate_by_partition(cleansing.validated(lines, keep=("topic_partition",)))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_messages(spark, folder).select("seq", "value", "topic_partition", "arrived_at")
    return audit.arrival_lag(cleansing.decode_orders(lines, keep=("topic_partition", "arrived_at")))


# DuckDB statements of the feed jobs, used to check them.  They parse each
# message with DuckDB's own JSON reader, take the last of repeated members
# from json_each, and state the conversion rules directly.
# OUTER_SPACE is the class of outer white space that dish and city names lose.
OUTER_SPACE = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
               "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{OUTER_SPACE}+|{OUTER_SPACE}+$', '', 'g')"


def _falsy_sql(j: str, t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN true "
            f"WHEN {t} = 'BOOLEAN' THEN {j} = 'false' "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({j} AS DOUBLE) = 0 "
            f"WHEN {t} = 'VARCHAR' THEN json_extract_string({j}, '$') = '' "
            f"WHEN {t} = 'ARRAY' THEN json_array_length({j}) = 0 "
            f"WHEN {t} = 'OBJECT' THEN len(json_keys({j})) = 0 ELSE false END)")


def _bigint_sql(j: str, t: str) -> str:
    s = _strip_sql(f"json_extract_string({j}, '$')")
    return (f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({j} AS DECIMAL(38, 10))) AS BIGINT) "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {j} = 'true' THEN 1 ELSE 0 END "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"END)")


MESSAGE_FIELDS_SQL = f"""
WITH m AS (
  SELECT seq, value,
         CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END
           AS is_object
  FROM order_messages),
e AS (
  SELECT m.seq, j.key, j.value AS jv, j.type AS jt,
         row_number() OVER (PARTITION BY m.seq, j.key ORDER BY j.id DESC) AS rn
  FROM m, json_each(CASE WHEN m.is_object THEN m.value ELSE '{{}}' END) j
  WHERE j.key IN ('food_item', 'restaurant_id', 'order_id', 'location', 'user_id', 'timestamp')),
f AS (
  SELECT m.seq, m.value, m.is_object,
         max(e.jv) FILTER (WHERE e.key = 'food_item') AS food_j,
         max(e.jt) FILTER (WHERE e.key = 'food_item') AS food_t,
         max(e.jv) FILTER (WHERE e.key = 'restaurant_id') AS rest_j,
         max(e.jt) FILTER (WHERE e.key = 'restaurant_id') AS rest_t,
         max(e.jv) FILTER (WHERE e.key = 'order_id') AS order_j,
         max(e.jt) FILTER (WHERE e.key = 'order_id') AS order_t,
         max(e.jv) FILTER (WHERE e.key = 'location') AS loc_j,
         max(e.jt) FILTER (WHERE e.key = 'location') AS loc_t,
         max(e.jv) FILTER (WHERE e.key = 'user_id') AS user_j,
         max(e.jt) FILTER (WHERE e.key = 'user_id') AS user_t,
         max(e.jv) FILTER (WHERE e.key = 'timestamp') AS ts_j,
         max(e.jt) FILTER (WHERE e.key = 'timestamp') AS ts_t
  FROM m LEFT JOIN e ON e.seq = m.seq AND e.rn = 1
  GROUP BY m.seq, m.value, m.is_object)
SELECT seq, value, is_object, food_j, food_t, rest_j, rest_t, order_j, order_t, loc_j, loc_t,
       user_j, user_t, ts_j, ts_t,
       {_bigint_sql('rest_j', 'rest_t')} AS restaurant_id,
       CASE WHEN order_t IS NULL THEN 0 ELSE {_bigint_sql('order_j', 'order_t')} END AS order_id,
       CASE WHEN food_t = 'VARCHAR' THEN {_strip_sql("lower(json_extract_string(food_j, '$'))")} END
         AS food_item,
       CASE WHEN loc_t IS NULL THEN 'unknown'
            WHEN loc_t = 'VARCHAR' THEN {_strip_sql("json_extract_string(loc_j, '$')")} END AS location
FROM f"""

VALIDATED_SQL = f"""
SELECT *, CASE WHEN NOT is_object THEN 'malformed_json'
               WHEN {_falsy_sql('food_j', 'food_t')} OR {_falsy_sql('rest_j', 'rest_t')}
                 THEN 'missing_required'
               WHEN food_t <> 'VARCHAR' THEN 'bad_food_type'
               WHEN restaurant_id IS NULL THEN 'bad_restaurant_id'
               WHEN order_t IS NOT NULL AND order_id IS NULL THEN 'bad_order_id'
               WHEN loc_t IS NOT NULL AND loc_t <> 'VARCHAR' THEN 'bad_location'
               WHEN food_item = '' THEN 'blank_food' END AS reason
FROM ({MESSAGE_FIELDS_SQL})"""

CLEAN_ORDERS_SQL = f"""
SELECT seq, order_id, food_item, restaurant_id, location
FROM ({VALIDATED_SQL}) WHERE reason IS NULL"""

REJECTED_ORDERS_SQL = f"""
SELECT seq, value, reason FROM ({VALIDATED_SQL}) WHERE reason IS NOT NULL"""

FOOD_TRENDS_SQL = f"""
SELECT food_item, CAST(count(*) AS BIGINT) AS count FROM ({CLEAN_ORDERS_SQL}) GROUP BY food_item"""

RESTAURANT_LOAD_SQL = f"""
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS order_count
FROM ({CLEAN_ORDERS_SQL}) GROUP BY restaurant_id"""

CITY_DEMAND_SQL = f"""
SELECT location, food_item, CAST(count(*) AS BIGINT) AS count
FROM ({CLEAN_ORDERS_SQL}) GROUP BY location, food_item"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, arg_max(food_item, seq) AS food_item, arg_max(restaurant_id, seq) AS restaurant_id,
       arg_max(location, seq) AS location
FROM ({CLEAN_ORDERS_SQL}) GROUP BY order_id"""

RUNNING_COUNTS_SQL = f"""
SELECT seq, food_item, restaurant_id, location,
       CAST(count(*) OVER (PARTITION BY food_item ORDER BY seq) AS BIGINT) AS food_count,
       CAST(count(*) OVER (PARTITION BY restaurant_id ORDER BY seq) AS BIGINT) AS restaurant_count,
       CAST(count(*) OVER (PARTITION BY location, food_item ORDER BY seq) AS BIGINT) AS city_food_count
FROM ({CLEAN_ORDERS_SQL})"""

FEED_TOP_FOOD_PER_CITY_SQL = f"""
SELECT city, top_food, count FROM (
  SELECT location AS city, food_item AS top_food, count,
         row_number() OVER (PARTITION BY location ORDER BY count DESC, food_item) AS rn
  FROM ({CITY_DEMAND_SQL})) WHERE rn = 1"""

REJECT_REASON_COUNTS_SQL = f"""
WITH o AS (SELECT coalesce(reason, 'accepted') AS outcome FROM ({VALIDATED_SQL})),
k AS (SELECT * FROM (VALUES ('accepted'), ('malformed_json'), ('missing_required'), ('bad_food_type'),
                            ('bad_restaurant_id'), ('bad_order_id'), ('bad_location'), ('blank_food')) t(outcome)),
n AS (SELECT count(*) AS total FROM order_messages)
SELECT k.outcome, CAST(count(o.outcome) AS BIGINT) AS messages,
       CASE WHEN max(n.total) = 0 THEN 0.0 ELSE count(o.outcome) / max(n.total) END AS share
FROM k CROSS JOIN n LEFT JOIN o ON o.outcome = k.outcome GROUP BY k.outcome"""

REPEATED_MESSAGES_SQL = """
SELECT seq, first_seq FROM (
  SELECT seq, min(seq) OVER (PARTITION BY value) AS first_seq FROM order_messages WHERE value IS NOT NULL)
WHERE seq > first_seq"""

INGEST_RECONCILIATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST((SELECT count(*) FROM ({REPEATED_MESSAGES_SQL})) AS BIGINT) AS resent
FROM ({VALIDATED_SQL})"""

REQUIRED_FIELDS_FILTER_SQL = f"""
SELECT seq, value FROM ({MESSAGE_FIELDS_SQL})
WHERE is_object AND NOT {_falsy_sql('food_j', 'food_t')} AND NOT {_falsy_sql('rest_j', 'rest_t')}"""

NORMALIZE_FOOD_SQL = f"""
SELECT DISTINCT json_extract_string(food_j, '$') AS raw_food, nullif(food_item, '') AS food_item
FROM ({MESSAGE_FIELDS_SQL}) WHERE is_object AND food_t = 'VARCHAR'"""

COERCE_IDS_SQL = f"""
SELECT seq, restaurant_id, order_id FROM ({MESSAGE_FIELDS_SQL}) WHERE is_object"""

DEFAULT_LOCATION_SQL = f"""
SELECT seq, location FROM ({MESSAGE_FIELDS_SQL}) WHERE is_object"""

# A JSON integer literal within 64 bits, or a JSON string, taken as it is.
def _strict_int_sql(j: str, t: str) -> str:
    return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({j} AS BIGINT) END"


def _strict_str_sql(j: str, t: str) -> str:
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({j}, '$') END"


DECODE_ORDERS_SQL = f"""
SELECT seq, is_object,
       {_strict_int_sql('order_j', 'order_t')} AS order_id,
       {_strict_int_sql('user_j', 'user_t')} AS user_id,
       {_strict_str_sql('food_j', 'food_t')} AS food_item,
       {_strict_int_sql('rest_j', 'rest_t')} AS restaurant_id,
       {_strict_str_sql('loc_j', 'loc_t')} AS location,
       CASE WHEN regexp_full_match({_strict_str_sql('ts_j', 'ts_t')},
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime({_strict_str_sql('ts_j', 'ts_t')}, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM ({MESSAGE_FIELDS_SQL})"""

FIRST_N_ORDERS_SQL = "SELECT seq, value FROM order_messages ORDER BY seq LIMIT 20"


def _raw_food_sample_sql(n: int) -> str:
    return f"""
SELECT CASE WHEN food_t = 'VARCHAR' THEN json_extract_string(food_j, '$') END AS food_item
FROM ({MESSAGE_FIELDS_SQL})
WHERE seq IN (SELECT seq FROM order_messages ORDER BY seq LIMIT {n})
  AND is_object AND food_t IN ('VARCHAR', 'NULL')"""


SAMPLE_FOOD_COUNTS_SQL = f"""
SELECT food_item, CAST(count(*) AS BIGINT) AS count FROM ({_raw_food_sample_sql(20)}) GROUP BY food_item"""

SAMPLE_TRENDING_FOODS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, food_item NULLS LAST) AS BIGINT) AS position,
         food_item, CAST(count(*) AS BIGINT) AS count
  FROM ({_raw_food_sample_sql(30)}) GROUP BY food_item) WHERE position <= 20"""

LONG_COUNTS_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL})
SELECT 'food' AS dimension, CAST(NULL AS VARCHAR) AS location, food_item,
       CAST(NULL AS BIGINT) AS restaurant_id, CAST(count(*) AS BIGINT) AS count FROM c GROUP BY food_item
UNION ALL
SELECT 'restaurant', NULL, NULL, restaurant_id, CAST(count(*) AS BIGINT) FROM c GROUP BY restaurant_id
UNION ALL
SELECT 'city_food', location, food_item, NULL, CAST(count(*) AS BIGINT) FROM c GROUP BY location, food_item"""

CHANGELOG_SQL = f"""
WITH r AS ({RUNNING_COUNTS_SQL})
SELECT seq, 'food' AS dimension, CAST(NULL AS VARCHAR) AS location, food_item,
       CAST(NULL AS BIGINT) AS restaurant_id, food_count AS count FROM r
UNION ALL SELECT seq, 'restaurant', NULL, NULL, restaurant_id, restaurant_count FROM r
UNION ALL SELECT seq, 'city_food', location, food_item, NULL, city_food_count FROM r"""

DEMAND_BY_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL '1 minute', m.arrived_at) AS window_start,
       time_bucket(INTERVAL '1 minute', m.arrived_at) + INTERVAL '1 minute' AS window_end,
       c.food_item, count(*) AS count
FROM ({CLEAN_ORDERS_SQL}) c JOIN order_messages m USING (seq)
WHERE m.arrived_at IS NOT NULL
GROUP BY ALL"""


KITCHEN_SHARE_SQL = f"""
SELECT restaurant_id, order_count, order_count / sum(order_count) OVER () AS share,
       order_count / sum(order_count) OVER () > 0.05 AS hot
FROM ({RESTAURANT_LOAD_SQL})"""

CITY_TOTALS_SQL = f"""
SELECT location AS city, CAST(count(*) AS BIGINT) AS count FROM ({CLEAN_ORDERS_SQL}) GROUP BY location"""

RISING_DISHES_SQL = f"""
WITH t AS (SELECT max(arrived_at) AS latest FROM order_messages),
c AS (SELECT food_item, count(*) FILTER (WHERE arrived_at > latest - INTERVAL 24 HOURS) AS recent_count,
             count(*) FILTER (WHERE arrived_at <= latest - INTERVAL 24 HOURS) AS previous_count
      FROM ({CLEAN_ORDERS_SQL}) JOIN order_messages USING (seq), t
      WHERE arrived_at > latest - INTERVAL 48 HOURS GROUP BY food_item)
SELECT row_number() OVER (ORDER BY recent_count - previous_count DESC, food_item) AS position, food_item,
       recent_count, previous_count, recent_count - previous_count AS change FROM c"""

DISH_AFFINITY_SQL = f"""
WITH has AS (SELECT DISTINCT d.user_id, c.food_item FROM ({CLEAN_ORDERS_SQL}) c JOIN ({DECODE_ORDERS_SQL}) d USING (seq)
             WHERE d.user_id IS NOT NULL),
one AS (SELECT food_item, count(*) AS n FROM has GROUP BY food_item)
SELECT a.food_item AS food_a, b.food_item AS food_b, count(*) AS customers,
       count(*) * (SELECT count(DISTINCT user_id) FROM has) / (any_value(x.n) * any_value(y.n)) AS lift
FROM has a JOIN has b ON a.user_id = b.user_id AND a.food_item < b.food_item
JOIN one x ON x.food_item = a.food_item JOIN one y ON y.food_item = b.food_item
GROUP BY a.food_item, b.food_item"""

REJECT_RATE_BY_PARTITION_SQL = f"""
SELECT topic_partition, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS reject_rate
FROM ({VALIDATED_SQL}) JOIN order_messages USING (seq) GROUP BY topic_partition"""

ARRIVAL_LAG_SQL = f"""
WITH l AS (SELECT topic_partition, CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag
           FROM ({DECODE_ORDERS_SQL}) JOIN order_messages USING (seq))
SELECT topic_partition, count(lag) AS timed, count(*) - count(lag) AS untimed,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, quantile_disc(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag FROM l GROUP BY topic_partition"""
