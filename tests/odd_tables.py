"""Small input tables with dirty data and skewed keys. All ids and values are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

from patronage.domain import (
    MERCHANT_RANGE_COLUMNS,
    MERCHANT_NUMERICALS,
    MERCHANT_TRENDS,
)
from tests.support import make_purchase, write_table

BUSY_CARD, BUSY_SHOP = "card_busy", "shop_busy"
_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_EDGE_CASE_STRINGS = (None, "", " Y", "y", "?")
_EDGE_CASE_MERCHANT_IDS = (
    None,
    "",
    "SHOP_1",
    "shop_1 ",
    "loja_ç",
    'shop "a", b',
    "x" * 2000,
    "\U0001f6d2",
    "ﬁ",
)
_EDGE_CASE_TIMESTAMPS = (
    dt.datetime(2017, 10, 15, 0, 30),
    dt.datetime(2017, 1, 1),
    dt.datetime(2018, 5, 1, 23, 59, 59),
    dt.datetime(2018, 5, 2),
    dt.datetime(2016, 1, 1, 4),
)


def write_edge_case_tables(folder: Path) -> str:
    """Write skewed input tables and return their folder.

    One card and one merchant each account for a third of the historical transactions.
    That merchant also accounts for a third of the rows in the merchants table.
    """
    rng = random.Random(7)

    def maybe_replace(value, replacements=(None,), rate=0.08):
        return rng.choice(replacements) if rng.random() < rate else value

    def make_card(card_id: str, feature_1_levels: int) -> dict:
        month = f"{rng.randint(2015, 2017)}-{rng.randint(1, 12):02d}"
        bad_months = (
            None,
            "",
            "2017-13",
            "2017-6",
            " 2017-06",
            "2017-06\n",
            "2017-06-01",
            "2018-05",
            "2019-01",
        )
        return {
            "card_id": card_id,
            "first_active_month": maybe_replace(month, bad_months, 0.3),
            "feature_1": maybe_replace(rng.randint(1, feature_1_levels)),
            "feature_2": maybe_replace(rng.randint(1, 3)),
            "feature_3": maybe_replace(rng.randint(0, 1)),
            "target": maybe_replace(
                round(rng.gauss(0, 2), 1), (-33.25, -33.25, -30.0), 0.2
            ),
        }

    def make_transaction(lags: range, start: dt.datetime, days: int) -> dict:
        timestamp = start + dt.timedelta(seconds=rng.randrange(days * 86_400))
        return {
            "card_id": maybe_replace(
                f"card_{int(rng.triangular(4, 110, 10))}", [BUSY_CARD], 1 / 3
            ),
            "merchant_id": maybe_replace(
                maybe_replace(f"shop_{rng.randrange(34)}", _EDGE_CASE_MERCHANT_IDS),
                [BUSY_SHOP],
                1 / 3,
            ),
            "authorized_flag": maybe_replace(rng.choice("YYYN"), _EDGE_CASE_STRINGS),
            "category_1": maybe_replace(rng.choice("YNN"), _EDGE_CASE_STRINGS),
            "category_2": maybe_replace(
                float(rng.randint(1, 5)), (*_NON_FINITE_VALUES, 2.5, 7.0)
            ),
            "category_3": maybe_replace(rng.choice("AABC"), (*_EDGE_CASE_STRINGS, "a")),
            "city_id": maybe_replace(rng.randint(-1, 40), (None, 2**40)),
            "state_id": maybe_replace(rng.randint(-1, 8)),
            "subsector_id": maybe_replace(rng.randint(1, 12)),
            "merchant_category_id": maybe_replace(rng.randint(1, 900)),
            "installments": maybe_replace(rng.randint(0, 4), (None, -1, 999)),
            "month_lag": rng.choice(lags),
            "purchase_amount": maybe_replace(
                round(rng.expovariate(2) - 0.72, 6), _NON_FINITE_VALUES
            ),
            "purchase_date": maybe_replace(timestamp, _EDGE_CASE_TIMESTAMPS),
        }

    def make_merchant(merchant_id: str) -> dict:
        return {
            "merchant_id": merchant_id,
            **{
                name: maybe_replace(rng.randint(1, 9))
                for name in ("merchant_group_id", "merchant_category_id")
            },
            **{
                name: maybe_replace(rng.randint(-1, 5))
                for name in ("subsector_id", "city_id", "state_id")
            },
            **{
                name: maybe_replace(rng.choice("YN"), _EDGE_CASE_STRINGS, 0.2)
                for name in ("category_1", "category_4")
            },
            "category_2": maybe_replace(
                float(rng.randint(1, 5)), _NON_FINITE_VALUES, 0.2
            ),
            **{
                name: maybe_replace(rng.choice("ABCDE"), _EDGE_CASE_STRINGS, 0.2)
                for name in MERCHANT_RANGE_COLUMNS
            },
            **{
                name: maybe_replace(rng.randint(-2, 6) / 16, _NON_FINITE_VALUES, 0.2)
                for name in MERCHANT_NUMERICALS
            },
            **{
                name: maybe_replace(
                    round(rng.lognormvariate(0, 1), 6), _NON_FINITE_VALUES, 0.2
                )
                for name in MERCHANT_TRENDS
            },
            **{
                f"active_months_lag{months}": maybe_replace(rng.randint(1, months))
                for months in (3, 6, 12)
            },
        }

    historical_rows = [
        make_transaction(range(-13, 1), dt.datetime(2017, 1, 1), 420)
        for _ in range(900)
    ]
    historical_rows += historical_rows[:25]
    historical_rows += [make_purchase(card_id="card_1", purchase_amount=6e6)] * 3
    historical_rows += [
        make_purchase(
            card_id="card_2", purchase_amount=math.nan, merchant_id=None, city_id=None
        )
    ] * 2
    new_rows = [
        make_transaction(range(1, 3), dt.datetime(2018, 3, 1), 60) for _ in range(150)
    ]
    new_rows += [
        make_purchase(
            card_id="card_3", month_lag=1, purchase_date=dt.datetime(2018, 5, 2)
        )
    ]
    merchants = [
        make_merchant(f"shop_{number}") for number in [*range(30), 3, 4, 4, 99]
    ]
    merchants += [
        merchants[0],
        make_merchant(""),
        *(make_merchant(BUSY_SHOP) for _ in range(18)),
    ]

    # card_6 is in both sets; card_0 and the last scoring cards have no purchases.
    train_ids = [f"card_{number}" for number in range(100) if number % 3 or number < 9]
    scoring_ids = [BUSY_CARD, *(f"card_{number}" for number in range(6, 130, 3))]
    write_table(
        folder,
        "train_cards",
        (make_card(card_id, feature_1_levels=5) for card_id in train_ids),
    )
    write_table(
        folder,
        "scoring_cards",
        (make_card(card_id, feature_1_levels=6) for card_id in scoring_ids),
    )
    write_table(folder, "historical_transactions", historical_rows)
    write_table(folder, "new_transactions", new_rows)
    write_table(folder, "merchants", merchants)
    return str(folder)
