"""Business constants for the card data."""

import datetime as dt

# Default reference date for age and recency features. Jobs can override it.
DEFAULT_AS_OF = dt.date(2018, 5, 1)
DEFAULT_SEED = 42

TRAIN, SCORING = "train", "scoring"
HISTORICAL, NEW = "historical", "new"
PERIODS = (HISTORICAL, NEW)

# The same card_id can appear in both card sets, so card_set is part of the composite key.
CARD_KEY = ("card_set", "card_id")
LABEL_COLUMNS = ("target", "rare_datapoints")

# A card is labelled "rare" (an outlier) when its loyalty score is below this threshold.
RARE_TARGET_THRESHOLD = -30.0
# A card is flagged as likely rare when its predicted probability exceeds this threshold.
RARE_THRESHOLD = 0.02

AMOUNT_CAP = 0.8
UNKNOWN_INSTALLMENTS = (-1, 999)
# Added to the installment count to avoid division by zero when computing the price.
INSTALLMENT_EPSILON = 0.01

# Holidays in MM-DD format. The same dates are used every year, even for movable holidays.
HOLIDAY_YEARS = (2017, 2018)
HOLIDAY_MONTH_DAYS = (
    "01-01",
    "02-14",
    "04-14",
    "04-16",
    "04-21",
    "05-01",
    "06-15",
    "08-28",
    "09-07",
    "10-12",
    "11-02",
    "11-15",
    "12-24",
    "12-25",
    "12-31",
)
HOLIDAYS = tuple(
    dt.date.fromisoformat(f"{year}-{day}")
    for year in HOLIDAY_YEARS
    for day in HOLIDAY_MONTH_DAYS
)

# Levels to one-hot encode for each categorical column.
CARD_LEVELS = {
    "feature_1": (1, 2, 3, 4, 5),
    "feature_2": (1, 2, 3),
    "feature_3": (0, 1),
}
TRANSACTION_LEVELS = {"category_2": (1, 2, 3, 4, 5), "category_3": ("A", "B", "C")}
MERCHANT_LEVELS = {
    "category_2": (1, 2, 3, 4, 5),
    "most_recent_sales_range": ("A", "B", "C", "D", "E"),
    "most_recent_purchases_range": ("A", "B", "C", "D", "E"),
    "active_months_lag3": tuple(range(1, 4)),
    "active_months_lag6": tuple(range(1, 7)),
    "active_months_lag12": tuple(range(1, 13)),
}

CARD_CATEGORICAL_COLUMNS = tuple(CARD_LEVELS)
TRANSACTION_CATEGORIES = tuple(TRANSACTION_LEVELS)
TRANSACTION_FLAGS = ("authorized_flag", "category_1")
# ID columns whose distinct counts measure how widely a card is used.
DISTINCT_COUNT_COLUMNS = (
    "city_id",
    "state_id",
    "subsector_id",
    "merchant_category_id",
    "merchant_id",
)

MERCHANT_FLAGS = ("category_1", "category_4")
MERCHANT_RANGE_COLUMNS = ("most_recent_sales_range", "most_recent_purchases_range")
MERCHANT_ACTIVITY = ("active_months_lag3", "active_months_lag6", "active_months_lag12")
MERCHANT_NUMERICALS = ("numerical_1", "numerical_2")
MERCHANT_TRENDS = (
    "avg_sales_lag3",
    "avg_purchases_lag3",
    "avg_sales_lag6",
    "avg_purchases_lag6",
    "avg_sales_lag12",
    "avg_purchases_lag12",
)
