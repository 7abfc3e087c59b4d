"""Nearest stores against brute force; clusters and forecasts against their definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.plans import forecast, geography
from tillroll.plans.warehouse import Warehouse


def brute_force(rows):
    codes = [r[0] for r in rows]
    lat = np.array([r[1] for r in rows])
    lon = np.array([r[2] for r in rows])
    out = {}
    for i, c in enumerate(codes):
        d = geography._haversine_np(lat[i], lon[i], lat, lon)
        cands = sorted((d[j], codes[j]) for j in range(len(codes)) if j != i)
        if cands:
            out[c] = (cands[0][1], cands[0][0])
    return out


@pytest.mark.parametrize("capacity", [2048, 4])
def test_nearest_store_matches_brute_force(spark, sf001, capacity):
    stores = Warehouse(spark, sf001).stores
    rows = [(r.store_code, r.latitude, r.longitude) for r in stores.collect()]
    got = {r.store_code: (r.nearest_store_code, r.distance_km)
           for r in geography.nearest_stores(stores, capacity).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for code, (other, dist) in expected.items():
        assert got[code][0] == other
        assert got[code][1] == pytest.approx(dist, abs=1e-6)


def test_nearest_store_odd_layouts(spark):
    # Made-up stores: shared coordinates, the date line, both poles, and ties at equal distance.
    rows = [("A", 10.0, 10.0), ("B", 10.0, 10.0), ("C", 10.0, 10.0), ("D", 0.0, 179.9), ("E", 0.0, -179.9),
            ("F", 89.9, 0.0), ("G", 89.9, 180.0), ("H", -89.0, 5.0), ("I", 45.0, 0.0), ("J", 45.0, 2.0),
            ("K", 45.0, -2.0), ("L", -30.0, 60.0)]
    stores = spark.createDataFrame(rows, "store_code string, latitude double, longitude double")
    expected = brute_force(rows)
    for capacity in (2, 3, 100):
        got = {r.store_code: (r.nearest_store_code, r.distance_km)
               for r in geography.nearest_stores(stores, capacity).collect()}
        assert got.keys() == expected.keys()
        for code, (other, dist) in expected.items():
            assert got[code][0] == other, (capacity, code)
            assert got[code][1] == pytest.approx(dist, abs=1e-6)


@pytest.mark.parametrize("capacity", [4, 12])
def test_nearest_store_across_the_date_line_in_split_cells(spark, capacity):
    # Made-up stores: pairs across the date line whose own cells hold only farther neighbours.
    draw = np.random.default_rng(3)
    rows = [(f"E{k}", float(lat), 179.95) for k, lat in enumerate(range(-60, 61, 10))]
    rows += [(f"W{k}", float(lat), -179.9) for k, lat in enumerate(range(-60, 61, 10))]
    rows += [(f"M{k}", lat, lon) for k, (lat, lon) in enumerate(zip(draw.uniform(-70, 70, 60).tolist(),
                                                                    draw.uniform(-180, 180, 60).tolist()))]
    rows += [(f"N{k}", float(lat) + 1, side) for k, (lat, side) in enumerate(
        (lat, side) for lat in range(-60, 61, 20) for side in (178.0, -178.0))]
    stores = spark.createDataFrame(rows, "store_code string, latitude double, longitude double")
    got = {r.store_code: (r.nearest_store_code, r.distance_km)
           for r in geography.nearest_stores(stores, capacity).collect()}
    expected = brute_force(rows)
    assert {code: other for code, (other, _) in got.items()} == {code: other for code, (other, _) in expected.items()}
    assert all(got[code][1] == pytest.approx(dist, abs=1e-6) for code, (_, dist) in expected.items())


def test_clusters_assign_nearest_centre(spark, sf001):
    stores = Warehouse(spark, sf001).stores
    out = geography.location_clusters(stores, k=4, seed=1).collect()
    centres = {r.cluster_id: (r.centre_latitude, r.centre_longitude) for r in out}
    assert len(out) == stores.count() and 1 <= len(centres) <= 4
    for r in out:
        dists = {cid: geography._haversine_np(r.latitude, r.longitude, c[0], c[1]) for cid, c in centres.items()}
        assert dists[r.cluster_id] == pytest.approx(min(dists.values()), abs=1e-6)


def test_forecast_recovers_trend_and_season(spark):
    # A made-up monthly series: level, trend and a month-of-year pattern, no noise.
    season = [5, -3, 8, 0, 2, -6, 4, 1, -2, 7, -9, 3]
    rows = []
    for t in range(48):
        year, month = 2019 + t // 12, t % 12 + 1
        rows.append(("GB", year, month, 100.0 + 2.0 * t + season[month - 1]))
    monthly = spark.createDataFrame(rows, "country_code string, year int, month int, total_sales double")
    got = forecast.forecast_revenue(monthly).orderBy("year", "month").collect()
    assert [(r.year, r.month) for r in got] == [(2023, m) for m in range(1, 13)]
    for r in got:
        t = (r.year - 2019) * 12 + r.month - 1
        assert r.forecast_sales == pytest.approx(100.0 + 2.0 * t + season[r.month - 1], abs=1e-6)
        assert r.history_months == 48


def test_forecast_has_seasons_for_every_length():
    # A made-up noiseless monthly series, cut to lengths around two years.
    season = [5, -3, 8, 0, 2, -6, 4, 1, -2, 7, -9, 3]
    series = pd.DataFrame([("GB", 2019 + t // 12, t % 12 + 1, 100.0 + 2.0 * t + season[t % 12]) for t in range(40)],
                          columns=["country_code", "year", "month", "total_sales"])
    for length in (18, 23, 24, 25):
        got = forecast.forecast_series(series[:length])["forecast_sales"].to_numpy()
        assert got == pytest.approx(series["total_sales"][length:length + 12].to_numpy(), abs=1e-3)
    for length in (1, 2, 3, 12, 13):
        assert np.isfinite(forecast.forecast_series(series[:length])["forecast_sales"]).all()


def test_backtest_is_exact_on_a_noiseless_series(spark):
    # A made-up noiseless monthly series: level, trend and a month-of-year pattern.
    season = [5, -3, 8, 0, 2, -6, 4, 1, -2, 7, -9, 3]
    rows = [("DE", 2018 + t // 12, t % 12 + 1, 50.0 + 1.5 * t + season[t % 12]) for t in range(60)]
    monthly = spark.createDataFrame(rows, "country_code string, year int, month int, total_sales double")
    got = forecast.backtest_revenue(monthly).collect()
    assert len(got) == 12 and all(r.abs_error == pytest.approx(0.0, abs=1e-6) for r in got)


def test_backtest_on_real_history(spark, sf001):
    from tillroll.plans.insights import country_month_revenue
    wh = Warehouse(spark, sf001)
    monthly = country_month_revenue(wh.orders, wh.products, wh.stores, wh.dates)
    got = forecast.backtest_revenue(monthly).collect()
    countries = {r.country_code for r in monthly.select("country_code").distinct().collect()}
    assert {r.country_code for r in got} == countries
    assert all(np.isfinite(r.forecast_sales) and r.abs_error >= 0 for r in got)
