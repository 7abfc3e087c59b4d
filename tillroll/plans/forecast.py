"""Revenue forecasts per store country.

Monthly revenue per country comes from the star schema (the same figures
as the country-month report).  Each country's series, one row per month
and so bounded by the calendar rather than by the data, is fitted with a
linear trend plus a ridge-regularised month-of-year effect, the same model
for every length; months without sales inside the series count as zero.  The next ``horizon``
months after the country's last month are forecast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.insights import country_month_revenue
from tillroll.plans.warehouse import open_warehouse

HORIZON_MONTHS = 12
FORECAST_SCHEMA = "country_code string, year int, month int, forecast_sales double, history_months int"


#: Ridge penalties of the month-of-year effect, weighed by how likely each makes the history.
PENALTIES = 10.0 ** np.arange(-8, 9)


def _design(t: np.ndarray, months: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(t)), t, *[months == m for m in range(1, 13)]]).astype(float)


def _fit(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of trend and months, averaged over the penalties by their restricted likelihood.

    A penalty is the ratio of the noise's variance to that of the months' effects.
    A history that repeats its months tells the two apart; the less it does, the
    more even the weights, so no length switches the season on.
    """
    trend, season = design[:, :2], design[:, 2:]
    left, _, _ = np.linalg.svd(trend)
    free = left[:, np.linalg.matrix_rank(trend):]  # what no trend can explain
    spread, axes = np.linalg.eigh(free.T @ season @ season.T @ free)
    power = (axes.T @ (free.T @ y)) ** 2
    variance = PENALTIES[:, None] + np.maximum(spread, 0.0)
    misfit = np.maximum((power / variance).sum(axis=1), np.finfo(float).tiny)
    likelihood = -0.5 * (np.log(variance).sum(axis=1) + len(power) * np.log(misfit))
    weights = np.exp(likelihood - likelihood.max())
    ridge = np.eye(design.shape[1])[2:]
    fits = [np.linalg.lstsq(np.vstack([design, np.sqrt(p) * ridge]), np.append(y, np.zeros(12)), rcond=None)[0]
            for p in PENALTIES]
    return weights @ np.array(fits) / weights.sum()


def forecast_series(history: pd.DataFrame, horizon: int = HORIZON_MONTHS) -> pd.DataFrame:
    """Forecast one country's monthly totals (columns year, month, total_sales)."""
    country = history["country_code"].iloc[0]
    index = (history["year"].astype(int) * 12 + history["month"].astype(int) - 1).to_numpy()
    sales = history["total_sales"].astype(float).fillna(0.0).to_numpy()
    span = np.arange(index.min(), index.max() + 1)
    y = np.zeros(len(span))
    np.add.at(y, index - span[0], sales)
    months = span % 12 + 1
    t = span - span[0]
    coef = _fit(_design(t, months), y)
    future = np.arange(span[-1] + 1, span[-1] + 1 + horizon)
    pred = _design(future - span[0], future % 12 + 1) @ coef
    return pd.DataFrame({"country_code": country, "year": (future // 12).astype("int32"),
                         "month": (future % 12 + 1).astype("int32"), "forecast_sales": pred,
                         "history_months": np.int32(len(span))})


BACKTEST_SCHEMA = ("country_code string, year int, month int, actual_sales double, forecast_sales double, "
                   "abs_error double, history_months int")


def backtest_series(history: pd.DataFrame, horizon: int = HORIZON_MONTHS) -> pd.DataFrame:
    """Hold out one country's last ``horizon`` months, forecast them from the rest, and compare."""
    country = history["country_code"].iloc[0]
    index = (history["year"].astype(int) * 12 + history["month"].astype(int) - 1).to_numpy()
    cutoff = index.max() - horizon
    train = history[index <= cutoff]
    empty = pd.DataFrame({c: [] for c in ["country_code", "year", "month", "actual_sales", "forecast_sales",
                                          "abs_error", "history_months"]})
    if train.empty:
        return empty
    predicted = forecast_series(train, horizon)
    actual = history.assign(_i=index).groupby("_i")["total_sales"].sum()
    key = predicted["year"].astype(int) * 12 + predicted["month"].astype(int) - 1
    predicted["actual_sales"] = [float(actual.get(k, 0.0)) for k in key]
    predicted["abs_error"] = (predicted["forecast_sales"] - predicted["actual_sales"]).abs()
    predicted["country_code"] = country
    return predicted[["country_code", "year", "month", "actual_sales", "forecast_sales", "abs_error",
                      "history_months"]]


def backtest_revenue(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast each country's last ``horizon`` known months from the months before them."""
    series = monthly.select("country_code", "year", "month", F.col("total_sales").cast("double").alias("total_sales"))
    return series.groupBy("country_code").applyInPandas(lambda pdf: backtest_series(pdf, horizon), BACKTEST_SCHEMA)


def forecast_revenue(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Next ``horizon`` months of revenue per country from (country_code, year, month, total_sales)."""
    series = monthly.select("country_code", "year", "month", F.col("total_sales").cast("double").alias("total_sales"))
    return series.groupBy("country_code").applyInPandas(lambda pdf: forecast_series(pdf, horizon), FORECAST_SCHEMA)


def forecast_monthly_revenue(spark: SparkSession, source_dir: str, horizon: int = HORIZON_MONTHS,
                             warehouse: str | None = None) -> DataFrame:
    """Forecast the next twelve months of revenue per store country."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return forecast_revenue(country_month_revenue(wh.orders, wh.products, wh.stores, wh.dates), horizon)


def forecast_monthly_revenue_backtest(spark: SparkSession, source_dir: str, horizon: int = HORIZON_MONTHS,
                                      warehouse: str | None = None) -> DataFrame:
    """How well the forecast would have predicted each country's last twelve known months."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return backtest_revenue(country_month_revenue(wh.orders, wh.products, wh.stores, wh.dates), horizon)
