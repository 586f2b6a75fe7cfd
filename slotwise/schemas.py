"""Source names, column names, keys and schemas shared by all jobs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PRINTS, TAPS, PAYS = "prints", "taps", "pays"
SOURCES = (PRINTS, TAPS, PAYS)

# Grouping keys for each grain at which events are aggregated.
USER_OFFER_KEYS = ["user_id", "value_prop"]
USER_OFFER_DAY_KEYS = [*USER_OFFER_KEYS, "day"]
SLOT_KEYS = [*USER_OFFER_KEYS, "position"]
IMPRESSION_KEYS = [*SLOT_KEYS, "day"]

LABEL_COLUMN = "bol_tap_same_day"
SLOT_HISTORY_COLUMNS = ["q_prints_past", "q_taps_past"]
PAYMENT_HISTORY_COLUMNS = ["q_pays_past", "sum_pays_past"]
HISTORY_COLUMNS = [*SLOT_HISTORY_COLUMNS, *PAYMENT_HISTORY_COLUMNS]
TRAINING_COLUMNS = [*IMPRESSION_KEYS, LABEL_COLUMN, *HISTORY_COLUMNS]

# Monetary amounts use decimals so that sums do not depend on the order in which partitions are aggregated.
AMOUNT_TYPE = DecimalType(18, 2)
AMOUNT_SUM_TYPE = DecimalType(28, 2)

EVENT_RECORD_SCHEMA = (
    StructType()
    .add("day", DateType())
    .add(
        "event_data",
        StructType().add("position", LongType()).add("value_prop", StringType()),
    )
    .add("user_id", LongType())
)
PAY_RECORD_SCHEMA = (
    StructType()
    .add("pay_date", DateType())
    .add("total", AMOUNT_TYPE)
    .add("user_id", LongType())
    .add("value_prop", StringType())
)

# Raw tables store the source record plus its load date.
RAW_EVENT_SCHEMA = StructType(list(EVENT_RECORD_SCHEMA)).add("load_day", DateType())
RAW_PAY_SCHEMA = StructType(list(PAY_RECORD_SCHEMA)).add("load_day", DateType())
RAW_SCHEMAS = {PRINTS: RAW_EVENT_SCHEMA, TAPS: RAW_EVENT_SCHEMA, PAYS: RAW_PAY_SCHEMA}
# Tables loaded from files that may be redelivered also record each row's delivery ID.
DELIVERY_ID_COLUMN = "delivery_id"
DAY_COLUMNS = {PRINTS: "day", TAPS: "day", PAYS: "pay_date"}

PIVOT_TRAINING_SCHEMA = (
    StructType()
    .add("pivot_date", DateType())
    .add("user_id", LongType())
    .add("value_prop", StringType())
    .add("position", LongType())
    .add("day", DateType())
    .add(LABEL_COLUMN, LongType())
    .add("q_prints_past", LongType())
    .add("q_taps_past", LongType())
    .add("q_pays_past", LongType())
    .add("sum_pays_past", AMOUNT_SUM_TYPE)
)

EXPERIMENT_USER_SCHEMA = (
    StructType().add("user_id", LongType()).add("is_holdout", BooleanType())
)

FILE_LISTING_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("environment", StringType())
    .add("source_name", StringType())
    .add("file_path", StringType())
    .add("delivered_at", TimestampNTZType())
)
FILE_LINES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)
