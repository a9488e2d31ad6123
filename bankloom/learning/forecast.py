"""Forecast each account's monthly spending from the preceding months."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.transactions import filter_purchases
from bankloom.functions.money import TOTAL_TYPE
from bankloom.scratch import materialize

# The forecast is a trailing median times a scale factor. Backtesting selects the window size and the factor.
MEDIAN_MONTHS = (3, 1, 2, 4, 6)
FACTORS = (1.0, 0.9, 0.8, 1.1)
BACKTEST_MONTHS = 3


def _trailing_median_sql(months_back: int, n_months: int) -> str:
    """Build SQL for the median of the ``n_months`` preceding the month ``months_back`` months before the target."""
    sorted_sql = f"array_sort(slice(outflows, {months_back + 2}, {n_months}))"
    return f"double({sorted_sql}[{(n_months - 1) // 2}] + {sorted_sql}[{n_months // 2}]) / 2"


def _backtest(account_outflows: DataFrame) -> tuple[int, float]:
    """Return the window size and factor with the lowest absolute error on the months just before the target."""
    trials_sql = ", ".join(
        f"struct({window} AS span, {_trailing_median_sql(lag, window)} AS median, double(outflows[{lag}]) AS actual)"
        for window, lag in product(MEDIAN_MONTHS, range(1, BACKTEST_MONTHS + 1))
    )
    errors_sql = ", ".join(
        f"sum(CAST(abs({factor} * median - actual) AS {TOTAL_TYPE}))"
        for factor in FACTORS
    )
    errors_by_window = dict(
        account_outflows.selectExpr(f"inline(array({trials_sql}))")
        .groupBy("span")
        .agg(F.expr(f"array({errors_sql})"))
        .collect()
    )
    return min(
        product(MEDIAN_MONTHS, FACTORS),
        key=lambda params: (
            errors_by_window[params[0]][FACTORS.index(params[1])]
            if errors_by_window
            else 0
        ),
    )


def forecast_month(transactions: DataFrame, month: date) -> DataFrame:
    """Return each account's ``predicted_outflow`` for a month, with the previous month's and the actual outflow.

    The median is robust to one-off large purchases, which keeps the absolute error low.
    """
    months_back_sql = (
        f"int(months_between(DATE '{month:%Y-%m}-01', trunc(date, 'month')))"
    )
    monthly_sums_sql = ", ".join(
        f"CAST(sum(IF(months_back = {lag}, amount, 0)) AS {TOTAL_TYPE})"
        for lag in range(1 + BACKTEST_MONTHS + max(MEDIAN_MONTHS))
    )
    account_outflows = materialize(
        filter_purchases(transactions)
        .withColumn("months_back", F.expr(months_back_sql))
        .groupBy("account_id")
        .agg(
            F.expr(f"array({monthly_sums_sql}) AS outflows"),
            F.expr("max(months_back) > 0 AS has_history"),
        )
        .filter("has_history")
    )
    window, factor = _backtest(account_outflows)
    return account_outflows.selectExpr(
        "account_id",
        "outflows[1] AS previous_outflow",
        "outflows[0] AS actual_outflow",
        f"{factor} * {_trailing_median_sql(0, window)} AS predicted_outflow",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the previous-month and zero baselines."""
    return forecasts.selectExpr(
        "count(*) AS n_accounts",
        "avg(abs(predicted_outflow - actual_outflow)) AS forecast_error",
        "avg(double(abs(previous_outflow - actual_outflow))) AS previous_month_error",
        "avg(double(actual_outflow)) AS zero_error",
    )
