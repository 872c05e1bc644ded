"""Table schemas and keys, one ``StructType`` per table, lower snake case."""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampNTZType()
FDIM = T.DecimalType(9, 6)

MEASURES = ["open", "high", "low", "close", "volume", "trades"]
PRICES = ["open", "high", "low", "close"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs.
VENUE = _struct(("venue_id", L), ("name", S))
VPIN_SETTING = _struct(("vpin_id", L), ("threshold", D))
VENUE_SESSION = _struct(("session_id", L), ("venue_id", L), ("weekday", L), ("open_minute", L), ("close_minute", L))
INSTRUMENT = _struct(("instrument_id", L), ("name", S), ("venue_id", L))
MINUTE_BARS = _struct(
    ("instrument", L), ("epoch", TS), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", D), ("trades", L), ("ingested_at", TS),
)
TICKS = _struct(
    ("trade_id", L), ("instrument", L), ("ts", TS), ("price", D), ("size", D), ("side", S),
)
BACKFILL_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))
FEED_MESSAGES = _struct(("msg_id", L), ("channel", S), ("received_at", TS), ("payload", S))
BAR_COMMANDS = _struct(
    ("cmd_id", L), ("issued_at", TS), ("action", S), ("instrument", L), ("epoch", TS),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("trades", L),
)
RUN_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("body", S))

RAW_TABLES: dict[str, T.StructType] = {
    "venue": VENUE,
    "vpin_setting": VPIN_SETTING,
    "venue_session": VENUE_SESSION,
    "instrument": INSTRUMENT,
    "minute_bars": MINUTE_BARS,
    "ticks": TICKS,
    "backfill_lines": BACKFILL_LINES,
    "feed_messages": FEED_MESSAGES,
    "bar_commands": BAR_COMMANDS,
    "run_requests": RUN_REQUESTS,
}

# Stored tables.
OHLCVT = _struct(
    ("instrument", L), ("epoch", TS), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", D), ("trades", L),
)
OHLCVT_KEY = ["instrument", "epoch"]

BARS = _struct(
    ("instrument", L), ("resolution", S), ("epoch", TS), ("open", D), ("high", D),
    ("low", D), ("close", D), ("volume", D), ("trades", L),
)
BARS_KEY = ["instrument", "resolution", "epoch"]

FFD = T.StructType(
    [T.StructField("instrument", L), T.StructField("resolution", S),
     T.StructField("fdim", FDIM), T.StructField("epoch", TS)]
    + [T.StructField(c, D) for c in MEASURES]
)
FFD_KEY = ["instrument", "resolution", "fdim", "epoch"]

MAX_MODES = 16
MODE_FAMILIES = ["imf", "if", "ia", "ip"]
EMD = T.StructType(
    [T.StructField("instrument", L), T.StructField("resolution", S),
     T.StructField("fdim", FDIM), T.StructField("epoch", TS)]
    + [T.StructField(f"{fam}_{i}", D) for fam in MODE_FAMILIES for i in range(MAX_MODES)]
)
EMD_KEY = FFD_KEY

PREMIUM_INDEX = _struct(
    ("spot_instrument", L), ("futures_instrument", L), ("resolution", S), ("epoch", TS),
    ("premium_index", D),
)
PREMIUM_INDEX_KEY = ["spot_instrument", "futures_instrument", "resolution", "epoch"]

VOLUME_BARS = _struct(
    ("instrument", L), ("vpin", L), ("epoch", TS), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", D), ("buy_volume", D), ("sell_volume", D), ("trades", D),
)
VOLUME_BARS_KEY = ["instrument", "vpin", "epoch"]
