"""Declared schemas of the stored tables and the bus records."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("sent_time", T.TimestampNTZType()),
])

BOUNDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("min_humidity", T.DoubleType()),
    T.StructField("max_humidity", T.DoubleType()),
    T.StructField("method", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ANOMALY_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("sent_time", T.TimestampNTZType()),
    T.StructField("temp_anomaly", T.BooleanType()),
    T.StructField("hum_anomaly", T.BooleanType()),
    T.StructField("method", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CAPTURE_COLUMNS = ["frame_time", "ip_src_host", "ip_dst_host", "tcp_srcport", "tcp_dstport",
                   "mqtt_topic", "mqtt_msg", "mqtt_len", "mqtt_msgtype", "mqtt_qos"]

CAPTURE = T.StructType([T.StructField(c, T.StringType()) for c in CAPTURE_COLUMNS])

BOUNDS_COLUMNS = ["min_temp", "max_temp", "min_humidity", "max_humidity"]
METHODS = ("quantile", "iqr")
