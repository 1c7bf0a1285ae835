"""Declared schemas of the input tables and of the relations the jobs produce."""

from pyspark.sql.types import (
    ArrayType, LongType, IntegerType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_MESSAGES = _schema(
    ("seq", LongType()),
    ("topic_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("arrived_at", TimestampNTZType()),
    ("value", StringType()),
)

ORDER_HISTORY = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("food_item", StringType()),
    ("restaurant_id", LongType()),
    ("location", StringType()),
    ("ordered_at", TimestampNTZType()),
    ("channel", StringType()),
)

FOOD_TRENDS = _schema(("food_item", StringType()), ("count", LongType()))
RESTAURANT_LOAD = _schema(("restaurant_id", LongType()), ("order_count", LongType()))
CITY_DEMAND = _schema(("location", StringType()), ("food_item", StringType()), ("count", LongType()))
LATEST_ORDERS = _schema(
    ("order_id", LongType()),
    ("food_item", StringType()),
    ("restaurant_id", LongType()),
    ("location", StringType()),
)

TABLES = {
    "order_messages": ORDER_MESSAGES,
    "order_history": ORDER_HISTORY,
    "stored_food_trends": FOOD_TRENDS,
    "stored_restaurant_load": RESTAURANT_LOAD,
    "stored_city_demand": CITY_DEMAND,
    "stored_orders": LATEST_ORDERS,
}

RAW_LINES = _schema(("seq", LongType()), ("value", StringType()))

CLEAN_ORDERS = _schema(
    ("seq", LongType()),
    ("order_id", LongType()),
    ("food_item", StringType()),
    ("restaurant_id", LongType()),
    ("location", StringType()),
)

REJECTS = _schema(("seq", LongType()), ("value", StringType()), ("reason", StringType()))

# Long form shared by every job that reports the three running totals.
LONG_COUNTS = _schema(
    ("dimension", StringType()),
    ("location", StringType()),
    ("food_item", StringType()),
    ("restaurant_id", LongType()),
    ("count", LongType()),
)

INSIGHTS = StructType([
    StructField("high_demand_food", _schema(("food_item", StringType()), ("count", LongType())), True),
    StructField("overloaded_restaurant",
                _schema(("restaurant_id", LongType()), ("order_count", LongType())), True),
    StructField("city_wise_demand", ArrayType(
        _schema(("city", StringType()), ("top_food", StringType()), ("count", LongType())), True), True),
    StructField("prediction", StringType(), True),
    StructField("load_balancing",
                _schema(("from", LongType()), ("to", LongType()), ("message", StringType())), True),
])
