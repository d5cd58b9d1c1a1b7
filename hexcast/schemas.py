"""Explicit schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

LOG_COLUMNS = [
    "from", "to", "service_type", "city_id", "hex_id", "rule_sheet_id",
    "surge_percent", "cumulative_surge_percent", "surge_absolute", "cumulative_surge_absolute",
    "rule_id", "increase_factor", "decrease_factor", "resolution", "reason", "absolute_reason",
    "accept_rate", "price_cnvr", "logstash_time", "created_date", "clickhouse_time",
]

SURGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("from", T.TimestampType()),
    T.StructField("to", T.TimestampType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("hex_id", T.LongType()),
    T.StructField("rule_sheet_id", T.LongType()),
    T.StructField("surge_percent", T.DoubleType()),
    T.StructField("cumulative_surge_percent", T.DoubleType()),
    T.StructField("surge_absolute", T.DoubleType()),
    T.StructField("cumulative_surge_absolute", T.DoubleType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("increase_factor", T.IntegerType()),
    T.StructField("decrease_factor", T.IntegerType()),
    T.StructField("resolution", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("absolute_reason", T.StringType()),
    T.StructField("accept_rate", T.DoubleType()),
    T.StructField("price_cnvr", T.DoubleType()),
    T.StructField("logstash_time", T.TimestampType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("clickhouse_time", T.TimestampType()),
])

COUNTER_MEMBERS = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("hexagon", T.LongType()),
    T.StructField("service", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("member", T.StringType()),
])

TASK_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("queue", T.StringType()),
    T.StructField("body", T.StringType()),
])

ACTIVE_MEMBERS = T.StructType([
    T.StructField("period_start", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("member", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

ENVELOPES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SNAPSHOT_COLUMNS = [
    "hexagon", "service_type", "city_id", "period_start", "period_end",
    "acceptance_rate", "price_conversion", "demand_signal", "supply_signal",
    "rule_sheet_id", "surge_percent", "surge_absolute",
    "cumulative_surge_percent", "cumulative_surge_absolute",
]

SNAPSHOTS = T.StructType([
    T.StructField("hexagon", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("acceptance_rate", T.DoubleType()),
    T.StructField("price_conversion", T.DoubleType()),
    T.StructField("demand_signal", T.DoubleType()),
    T.StructField("supply_signal", T.DoubleType()),
    T.StructField("rule_sheet_id", T.LongType()),
    T.StructField("surge_percent", T.DoubleType()),
    T.StructField("surge_absolute", T.DoubleType()),
    T.StructField("cumulative_surge_percent", T.DoubleType()),
    T.StructField("cumulative_surge_absolute", T.DoubleType()),
])

SERIES_LIST = T.StructType([
    T.StructField("hexagon", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("cell_ids", T.ArrayType(T.StringType())),
    T.StructField("horizons", T.ArrayType(T.IntegerType())),
])

TRAINING_LEDGER = T.StructType([
    T.StructField("train_date", T.DateType()),
    T.StructField("marked_at", T.TimestampType()),
])

SERVICE_CATALOG = T.StructType([
    T.StructField("service_type", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("service_category", T.IntegerType()),
])

ACTIVITY_UPDATES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    *ACTIVE_MEMBERS.fields,
])

SNAPSHOT_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    *SNAPSHOTS.fields,
])

STORED_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("hexagon", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("horizon_min", T.IntegerType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("driver_gap", T.DoubleType()),
    T.StructField("surge_delta_percent", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

SAVED_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("horizons", T.ArrayType(T.IntegerType())),
    T.StructField("conv1_weight", T.ArrayType(T.FloatType())),
    T.StructField("conv1_bias", T.ArrayType(T.FloatType())),
    T.StructField("conv2_weight", T.ArrayType(T.FloatType())),
    T.StructField("conv2_bias", T.ArrayType(T.FloatType())),
    T.StructField("fc_weight", T.ArrayType(T.FloatType())),
    T.StructField("fc_bias", T.ArrayType(T.FloatType())),
])

TABLES = {
    "surge_log": SURGE_LOG,
    "counter_members": COUNTER_MEMBERS,
    "task_messages": TASK_MESSAGES,
    "active_members": ACTIVE_MEMBERS,
    "envelopes": ENVELOPES,
    "snapshots": SNAPSHOTS,
    "series_list": SERIES_LIST,
    "forecast_requests": FORECAST_REQUESTS,
    "training_ledger": TRAINING_LEDGER,
    "service_catalog": SERVICE_CATALOG,
    "activity_updates": ACTIVITY_UPDATES,
    "snapshot_writes": SNAPSHOT_WRITES,
    "stored_forecasts": STORED_FORECASTS,
    "saved_models": SAVED_MODELS,
}

TASKS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("hexagon", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("collect_end", T.TimestampType()),
    T.StructField("pc_weight", T.DoubleType()),
    T.StructField("ar_weight", T.DoubleType()),
    T.StructField("valid", T.BooleanType()),
])

FORECASTS = T.StructType([
    T.StructField("hexagon", T.LongType()),
    T.StructField("service_type", T.IntegerType()),
    T.StructField("horizon_min", T.IntegerType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("driver_gap", T.DoubleType()),
    T.StructField("surge_delta_percent", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])
