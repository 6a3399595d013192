"""Input tables, each stored as `<table>.parquet` (a file or directory) in the data directory."""

from pyspark.sql import DataFrame, SparkSession

_RAW_FILES_SCHEMA = "file_id long, file_name string, body string"
_RECORD_SCHEMA = (
    "msg_offset long, msg_partition int, topic string, arrived_at timestamp_ntz"
)

SCHEMAS = {
    "history_files": _RAW_FILES_SCHEMA,
    "name_files": _RAW_FILES_SCHEMA,
    "snapshot_messages": f"{_RECORD_SCHEMA}, msg_key string, payload string",
    "archived_records": _RECORD_SCHEMA,
    "ticks": (
        "tick_id long, symb string, ts timestamp_ntz, received_at timestamp_ntz,"
        " price double, volume long"
    ),
    "minute_bars": "bar_id long, symb string, ts timestamp_ntz, price double, volume long",
    "bar_corrections": (
        "correction_id long, symb string, ts timestamp_ntz, change_kind string,"
        " price double, volume long"
    ),
    "watchlists": "list_id long, symb string",
    "search_requests": (
        "request_id long, symb string, as_of timestamp_ntz, rt_size int, hist_size int"
    ),
    "corporate_actions": (
        "action_id long, symb string, effective_date date, action_kind string, price_factor double"
    ),
    "chart_patterns": "pattern_id long, pattern_name string, points array<double>",
    "trading_sessions": "session_date date, open_ts timestamp_ntz, close_ts timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer it from the files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the table already exists."""
    path = f"{data_dir}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
