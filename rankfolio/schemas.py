"""Declared schemas of the landed tables and of the stored tables.

Landed files are read with these schemas rather than inferred ones, so a
vendor file with a drifted type fails loudly at the scan instead of deep in a
plan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SECURITY_DAILY = _schema(
    ("asset_id", LongType()), ("date", DateType()), ("ret", DoubleType()),
    ("price", DoubleType()), ("exchange_code", IntegerType()),
)
SECURITY_NAMES = _schema(
    ("asset_id", LongType()), ("ticker", StringType()), ("company_name", StringType()),
    ("valid_from", DateType()), ("valid_to", DateType()),
)
DELISTINGS = _schema(
    ("asset_id", LongType()), ("date", DateType()), ("dlret", DoubleType()), ("dlretx", DoubleType()),
    ("dlstcd", IntegerType()), ("dlprc", DoubleType()),
)
FIRM_RATIOS = _schema(
    ("asset_id", LongType()), ("public_date", DateType()), ("pe_ratio", DoubleType()),
    ("book_to_market_ratio", DoubleType()), ("roe", DoubleType()), ("capital_ratio", DoubleType()),
    ("price_to_sales_ratio", DoubleType()),
)
SHARE_COUNTS = _schema(("asset_id", LongType()), ("valid_from", DateType()), ("shares_outstanding", LongType()))
INDEX_DAILY = _schema(("date", DateType()), ("index_code", StringType()), ("simple_return", DoubleType()))
FUND_BARS = _schema(
    ("ticker", StringType()), ("date", TimestampNTZType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()), ("adj_close", DoubleType()),
)
PRICE_BARS = _schema(
    ("ticker", StringType()), ("date", TimestampNTZType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()), ("adj_close", DoubleType()),
    ("bar_interval", StringType()), ("chunk", IntegerType()), ("fetched_at", TimestampNTZType()),
)
CHART_PAYLOADS = _schema(
    ("ticker", StringType()), ("chunk", IntegerType()), ("fetched_at", TimestampNTZType()), ("body", StringType()),
)
SYMBOL_LINES = _schema(("line_no", LongType()), ("line", StringType()))
FETCH_LOG = _schema(
    ("ticker", StringType()), ("outcome", StringType()), ("error", StringType()), ("logged_at", TimestampNTZType()),
)
MACRO_OBS = _schema(
    ("series_id", StringType()), ("date", TimestampNTZType()), ("value", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)
MACRO_NAMES = _schema(("series_id", StringType()), ("series_name", StringType()), ("loaded_at", TimestampNTZType()))

LANDED = {
    "security_daily": SECURITY_DAILY,
    "security_names": SECURITY_NAMES,
    "delistings": DELISTINGS,
    "firm_ratios": FIRM_RATIOS,
    "share_counts": SHARE_COUNTS,
    "index_daily": INDEX_DAILY,
    "fund_bars": FUND_BARS,
    "price_bars": PRICE_BARS,
    "chart_payloads": CHART_PAYLOADS,
    "symbol_lines": SYMBOL_LINES,
    "fetch_log": FETCH_LOG,
    "macro_obs": MACRO_OBS,
    "macro_names": MACRO_NAMES,
}

# The chart service's JSON body: parallel arrays under the first result. An error is kept as its own JSON text.
CHART_BODY = StructType([
    StructField("chart", StructType([
        StructField("error", StringType()),
        StructField("result", ArrayType(StructType([
            StructField("timestamp", ArrayType(LongType())),
            StructField("indicators", StructType([
                StructField("quote", ArrayType(StructType([
                    StructField("open", ArrayType(DoubleType())),
                    StructField("high", ArrayType(DoubleType())),
                    StructField("low", ArrayType(DoubleType())),
                    StructField("close", ArrayType(DoubleType())),
                    StructField("volume", ArrayType(LongType())),
                ]))),
                StructField("adjclose", ArrayType(StructType([
                    StructField("adjclose", ArrayType(DoubleType())),
                ]))),
            ])),
        ]))),
    ])),
])

PRICE_HISTORY = _schema(
    ("ticker", StringType()), ("date", TimestampNTZType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()), ("adj_close", DoubleType()),
    ("daily_return", DoubleType()), ("log_return", DoubleType()),
)
LEDGER = _schema(
    ("ticker", StringType()), ("outcome", StringType()), ("error", StringType()), ("logged_at", TimestampNTZType()),
)
BENCHMARK_RETURNS = _schema(
    ("date", DateType()), ("benchmark_name", StringType()), ("simple_return", DoubleType()),
    ("log_return", DoubleType()),
)
PENDING = _schema(("ticker", StringType()), ("failed_before", BooleanType()), ("has_bars", BooleanType()))
