"""Record layouts shared by batch and streaming jobs."""

from pyspark.sql import types as T

# A consumed topic record, named as the jobs use it (Kafka's partition,
# offset and timestamp are renamed on read).
RECORD_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
RECORD_KEY = ["partition_id", "msg_offset"]

# The nine order fields in their typed (event) form.
ORDER_FIELDS = ["user_id", "app_name", "city_name", "restaurant_id",
                "food_category", "order_id", "score", "order_time", "ts"]
ORDER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("food_category", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# The stored history form: IDs as text and the score as a double.
HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("food_category", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Every JSON key is first read as text so that 7, "7" and 8.0 can all be
# judged by one rule.
ORDER_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ORDER_FIELDS])

# Decoded ad click: five text fields plus the UTC day of the click.
AD_CLICK_FIELDS = ["ts", "delicacies", "restaurant", "user", "ad"]

# Saved recommender factors, one row per model version and ID.
USER_FACTOR_SCHEMA = T.StructType([
    T.StructField("model_version", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])
RESTAURANT_FACTOR_SCHEMA = T.StructType([
    T.StructField("model_version", T.LongType()),
    T.StructField("restaurant_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])
