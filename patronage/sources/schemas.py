"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCORING_CARDS = _build_schema(
    card_id=_TEXT,
    first_active_month=_TEXT,
    feature_1=_INT,
    feature_2=_INT,
    feature_3=_INT,
)
TRAIN_CARDS = StructType([*SCORING_CARDS.fields, StructField("target", _DOUBLE)])

TRANSACTIONS = _build_schema(
    card_id=_TEXT,
    merchant_id=_TEXT,
    authorized_flag=_TEXT,
    category_1=_TEXT,
    category_2=_DOUBLE,
    category_3=_TEXT,
    city_id=_LONG,
    state_id=_LONG,
    subsector_id=_LONG,
    merchant_category_id=_LONG,
    installments=_INT,
    month_lag=_INT,
    purchase_amount=_DOUBLE,
    purchase_date=TimestampNTZType(),
)

MERCHANTS = _build_schema(
    merchant_id=_TEXT,
    merchant_group_id=_LONG,
    merchant_category_id=_LONG,
    subsector_id=_LONG,
    city_id=_LONG,
    state_id=_LONG,
    category_1=_TEXT,
    category_2=_DOUBLE,
    category_4=_TEXT,
    numerical_1=_DOUBLE,
    numerical_2=_DOUBLE,
    most_recent_sales_range=_TEXT,
    most_recent_purchases_range=_TEXT,
    avg_sales_lag3=_DOUBLE,
    avg_purchases_lag3=_DOUBLE,
    active_months_lag3=_INT,
    avg_sales_lag6=_DOUBLE,
    avg_purchases_lag6=_DOUBLE,
    active_months_lag6=_INT,
    avg_sales_lag12=_DOUBLE,
    avg_purchases_lag12=_DOUBLE,
    active_months_lag12=_INT,
)

TRANSACTION_FILES = _build_schema(file_name=_TEXT, content=_TEXT)

SOURCE_TABLES = {
    "train_cards": TRAIN_CARDS,
    "scoring_cards": SCORING_CARDS,
    "historical_transactions": TRANSACTIONS,
    "new_transactions": TRANSACTIONS,
    "merchants": MERCHANTS,
}
ALL_TABLES = {**SOURCE_TABLES, "transaction_files": TRANSACTION_FILES}
