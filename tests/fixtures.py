"""Small hand-built inputs with known answers (made up for the tests)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from mrrlens import schemas


def m(month: str) -> datetime.date:
    y, mo = month.split("-")
    return datetime.date(int(y), int(mo), 1)


PLANS = [(1, "Basic", 50), (2, "Plus", 100), (3, "Pro", 200)]

GOLDEN_CUSTOMERS = [
    (1, "2024-01", "Referral", 1, "100.00"),
    (2, "2024-01", "Outbound", 3, "600.51"),
    (3, "2024-01", "Content", 2, "150.00"),
    (4, "2024-02", "Paid Search", 1, "400.25"),
    (5, "2024-02", "Partners", 2, "300.00"),
    (6, "2024-04", "Referral", 1, "75.10"),
]

# customer_id, month, plan_id, mrr, then the expected prev_mrr, mrr_delta and label.
GOLDEN_ROWS = [
    (1, "2024-01", 1, 50, 0, 50, "New"),
    (1, "2024-02", 1, 50, 50, 0, "Flat"),
    (1, "2024-03", 2, 100, 50, 50, "Expansion"),
    (1, "2024-04", 3, 200, 100, 100, "Expansion"),
    (1, "2024-05", 3, 200, 200, 0, "Flat"),
    (2, "2024-01", 3, 200, 0, 200, "New"),
    (2, "2024-02", 3, 200, 200, 0, "Flat"),
    (2, "2024-03", 2, 100, 200, -100, "Contraction"),
    (2, "2024-04", None, 0, 100, -100, "Churn"),
    (3, "2024-01", None, 0, 0, 0, "Inactive"),
    (4, "2024-02", 2, 100, 0, 100, "New"),
    (4, "2024-03", None, 0, 100, -100, "Churn"),
    (5, "2024-02", 2, 100, 0, 100, "New"),
    (5, "2024-03", 2, 100, 100, 0, "Flat"),
    (5, "2024-04", 1, 50, 100, -50, "Contraction"),
    (5, "2024-05", 1, 50, 50, 0, "Flat"),
    (6, "2024-04", 1, 50, 0, 50, "New"),
    (6, "2024-05", None, 0, 50, -50, "Churn"),
]


def plans_df(spark, rows=PLANS):
    return spark.createDataFrame(rows, schemas.PLANS)


def customers_df(spark, rows=GOLDEN_CUSTOMERS):
    return spark.createDataFrame([(c, m(s), ch, p) for c, s, ch, p, _ in rows], schemas.CUSTOMERS)


def cost_df(spark, rows=GOLDEN_CUSTOMERS):
    return spark.createDataFrame([(c, ch, m(s), Decimal(cac)) for c, s, ch, _, cac in rows],
                                 schemas.ACQUISITION_COST)


def customer_month_df(spark, rows):
    return spark.createDataFrame([(r[0], m(r[1]), r[2], r[3]) for r in rows],
                                 schemas.CUSTOMER_MONTH)


def series(spark, **histories):
    """customer_month from per-customer MRR lists; None means no row that month.

    ``series(spark, A=[50, None, 100])`` gives customer 1 rows in 2024-01 and 2024-03.
    """
    rows = []
    for i, (_, values) in enumerate(sorted(histories.items()), start=1):
        for k, v in enumerate(values):
            if v is not None:
                plan = None if v == 0 else 1
                rows.append((i, m(f"2024-{k + 1:02d}"), plan, v))
    return spark.createDataFrame(rows, schemas.CUSTOMER_MONTH)
