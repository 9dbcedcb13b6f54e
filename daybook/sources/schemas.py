"""Fixed schemas for the source tables and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.functions.money import AMOUNT_TYPE, RATE_TYPE, TOTAL_TYPE

DAY = DateType()
FLAG = BooleanType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table is missing a column that its schema requires."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSTINGS = build_schema(
    oper_date=DAY,
    credit_account_rk=LONG,
    debet_account_rk=LONG,
    credit_amount=AMOUNT_TYPE,
    debet_amount=AMOUNT_TYPE,
    loaded_at=TIME,
)
# The business columns of a posting, without the ingestion timestamp.
POSTING_BODY = StructType([field for field in POSTINGS if field.name != "loaded_at"])
ACCOUNTS = build_schema(
    account_rk=LONG,
    currency_rk=LONG,
    char_type=TEXT,
    data_actual_date=DAY,
    data_actual_end_date=DAY,
)
RATES = build_schema(
    currency_rk=LONG,
    reduced_course=RATE_TYPE,
    data_actual_date=DAY,
    data_actual_end_date=DAY,
)
OPENING_BALANCES = build_schema(
    on_date=DAY, account_rk=LONG, currency_rk=LONG, balance_out=AMOUNT_TYPE
)
POSTING_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
ACCOUNT_UPDATES = StructType(
    [StructField("update_id", LONG), *ACCOUNTS, StructField("loaded_at", TIME)]
)
RATE_UPDATES = StructType(
    [StructField("update_id", LONG), *RATES, StructField("loaded_at", TIME)]
)
LOAD_LOG = build_schema(
    id=LONG,
    table_name=TEXT,
    on_date=DAY,
    status=TEXT,
    start_time=TIME,
    end_time=TIME,
    rows_loaded=LONG,
    error_message=TEXT,
)

SOURCE_SCHEMAS = {
    "postings": POSTINGS,
    "accounts": ACCOUNTS,
    "rates": RATES,
    "opening": OPENING_BALANCES,
    "posting_lines": POSTING_LINES,
    "account_updates": ACCOUNT_UPDATES,
    "rate_updates": RATE_UPDATES,
    "load_log": LOAD_LOG,
}

MART_KEY = ["on_date", "account_rk"]
TURNOVER_AMOUNT_COLUMNS = [
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
]
BALANCE_AMOUNT_COLUMNS = ["balance_out", "balance_out_rub"]
TURNOVER = build_schema(
    on_date=DAY, account_rk=LONG, **dict.fromkeys(TURNOVER_AMOUNT_COLUMNS, AMOUNT_TYPE)
)
BALANCE = build_schema(
    on_date=DAY, account_rk=LONG, **dict.fromkeys(BALANCE_AMOUNT_COLUMNS, AMOUNT_TYPE)
)
BALANCE_HISTORY = build_schema(
    on_date=DAY,
    account_rk=LONG,
    known_from=DAY,
    known_to=DAY,
    **dict.fromkeys(BALANCE_AMOUNT_COLUMNS, AMOUNT_TYPE),
)
QUARANTINE = build_schema(
    load_name=TEXT,
    on_date=DAY,
    account_rk=LONG,
    reason=TEXT,
    row_count=LONG,
    credit_amount=TOTAL_TYPE,
    debet_amount=TOTAL_TYPE,
    balance_out=TOTAL_TYPE,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name. A missing column raises ``SchemaError``; it is not null-filled."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"missing columns {missing_columns}; the table has {df.columns}"
        )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
