"""Declared schemas and column lists shared by every job."""

from pyspark.sql import types as T

# One daily bar element as the bar service delivers it.
BAR_ELEMENT = T.StructType(
    [
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.IntegerType()),
    ]
)

# One delivered bar-service response.
BAR_PAYLOAD = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("range_from", T.DateType()),
        T.StructField("range_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("adjusted", T.BooleanType()),
        T.StructField("results_count", T.IntegerType()),
        T.StructField("results", T.ArrayType(BAR_ELEMENT)),
        T.StructField("message", T.StringType()),
    ]
)

# One observation of an economic series, all fields as delivered text.
OBSERVATION_ELEMENT = T.StructType(
    [
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One economic-series response.
OBSERVATION_PAYLOAD = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("observations", T.ArrayType(OBSERVATION_ELEMENT)),
    ]
)

# One user watchlist entry.
WATCHLIST = T.StructType(
    [
        T.StructField("watch_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# One text line of a landed comma-separated file.
LANDING_LINE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The integrated (landing) table: 14 columns in file order.
LANDING = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("volume_weighted_avg_price", T.DoubleType()),
        T.StructField("opening_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("highest_price", T.DoubleType()),
        T.StructField("lowest_price", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("number_of_trades", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("unemployment_rate", T.DoubleType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]

# The header line every landed file starts with.
LANDING_HEADER = ",".join(LANDING_COLUMNS)

# Short bar field names of the service mapped to the warehouse column names.
BAR_FIELD_NAMES = {
    "v": "volume",
    "vw": "volume_weighted_avg_price",
    "o": "opening_price",
    "c": "close_price",
    "h": "highest_price",
    "l": "lowest_price",
    "t": "timestamp",
    "n": "number_of_trades",
}

# The bars table: the ten bar columns of a landing row.
BAR_COLUMNS = [
    "date",
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "close_price",
    "highest_price",
    "lowest_price",
    "timestamp",
    "number_of_trades",
    "symbol",
]

# Columns of the per-bar metrics relation, in output order.
BAR_METRIC_COLUMNS = [
    "date",
    "symbol",
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "close_price",
    "highest_price",
    "lowest_price",
    "number_of_trades",
    "daily_return",
    "moving_avg_50",
    "price_change",
    "intraday_volatility",
]

# Numeric columns of the per-bar metrics relation that the reports average.
BAR_METRIC_NUMERIC = BAR_METRIC_COLUMNS[2:]

# The current-bar table kept by upserts and streams.
CURRENT_BAR_COLUMNS = [
    "symbol",
    "date",
    "timestamp",
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "close_price",
    "highest_price",
    "lowest_price",
    "number_of_trades",
    "response_id",
    "fetched_at",
]

# The symbol that every list and landing run carries; feeds are compared with it.
BENCHMARK_SYMBOL = "QVX"

# The series the jobs join as the unemployment rate.
UNEMPLOYMENT_SERIES = "UNEMP_RATE"
