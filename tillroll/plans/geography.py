"""Where stores are: nearest neighbours and regional clusters.

Nearest store
    Exact great-circle nearest neighbour for every store without comparing
    all pairs.  Stores at identical coordinates are paired by aggregates.
    The distinct coordinates are split into cells of bounded size
    (latitude bands, then longitude sectors per band, at approximate
    quantiles).  Each cell finds its points' nearest neighbours inside
    itself; a result is final when it is closer than the cell's boundary.
    Any other point asks every cell its search cap reaches, and that cell
    answers.  A task only ever holds one cell.

Clusters
    k-means over stores as points on the unit sphere (Spark ML), so that
    regions do not tear at the date line.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.warehouse import open_warehouse
from tillroll.session import cut_lineage

# Mean Earth radius in km.
EARTH_RADIUS_KM = 6371.0088
# Distinct store locations per cell, aimed for when splitting.
CELL_CAPACITY = 2048
DEFAULT_CLUSTERS = 8

_RESULT_SCHEMA = "cell int, lat double, lon double, nearest_lat double, nearest_lon double, nearest_code string, " \
                 "distance_km double"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _haversine_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = p2 - p1, np.radians(lon2) - np.radians(lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def _nearest_among(q_lat, q_lon, c_lat, c_lon, c_code, exclude_same=True, chunk=256):
    """For each query point, the nearest candidate (distance, then smaller code); skips equal coordinates."""
    n = len(q_lat)
    best_d = np.full(n, np.inf)
    best_i = np.full(n, -1)
    if len(c_lat) == 0:
        return best_d, best_i
    codes = np.asarray(c_code, dtype=object)
    order = np.argsort(codes, kind="stable")
    c_lat, c_lon, codes = np.asarray(c_lat)[order], np.asarray(c_lon)[order], codes[order]
    for s in range(0, n, chunk):
        ql, qn = np.asarray(q_lat[s:s + chunk])[:, None], np.asarray(q_lon[s:s + chunk])[:, None]
        d = _haversine_np(ql, qn, c_lat[None, :], c_lon[None, :])
        if exclude_same:
            d[(c_lat[None, :] == ql) & (c_lon[None, :] == qn)] = np.inf
        idx = np.argmin(d, axis=1)
        best_d[s:s + chunk] = d[np.arange(len(idx)), idx]
        best_i[s:s + chunk] = np.where(np.isfinite(best_d[s:s + chunk]), order[idx], -1)
    return best_d, best_i


def _cell_of(lat: Column, lon_splits: Column, lat_splits: list[float], lon: Column) -> tuple[Column, Column]:
    splits = F.array(*[F.lit(float(s)) for s in lat_splits]) if lat_splits else F.array().cast("array<double>")
    band = F.size(F.filter(splits, lambda s: s <= lat))
    sector = F.size(F.filter(lon_splits, lambda s: s <= lon))
    return band, sector


def _bounds(points: DataFrame, capacity: int) -> tuple[list[float], DataFrame]:
    """Latitude band splits (on the driver, bounded) and a small table of longitude splits per band."""
    n = points.count()
    per_side = max(1, math.ceil(math.sqrt(n / capacity)))
    probs = [i / per_side for i in range(1, per_side)]
    lat_splits = sorted(set(points.approxQuantile("lat", probs, 0.001))) if probs else []
    splits_col = F.array(*[F.lit(float(s)) for s in lat_splits]) if lat_splits else F.array().cast("array<double>")
    banded = points.withColumn("band", F.size(F.filter(splits_col, lambda s: s <= F.col("lat"))))
    if per_side > 1:
        lon_q = F.percentile_approx("lon", probs, 1000)
        sectors = banded.groupBy("band").agg(F.array_sort(F.array_distinct(lon_q)).alias("lon_splits"))
    else:
        sectors = banded.select("band").distinct().withColumn("lon_splits", F.array().cast("array<double>"))
    return lat_splits, sectors


def nearest_locations(points: DataFrame, capacity: int = CELL_CAPACITY) -> DataFrame:
    """Nearest other location for every distinct (lat, lon, code) location; code is the location's smallest store code."""
    points = cut_lineage(points)
    lat_splits, sectors = _bounds(points, capacity)
    sectors = F.broadcast(sectors.withColumn("n_sectors", F.size("lon_splits") + 1))
    splits_col = F.array(*[F.lit(float(s)) for s in lat_splits]) if lat_splits else F.array().cast("array<double>")
    n_bands = len(lat_splits) + 1
    located = (points.withColumn("band", F.size(F.filter(splits_col, lambda s: s <= F.col("lat"))))
               .join(sectors, "band")
               .withColumn("sector", F.size(F.filter("lon_splits", lambda s: s <= F.col("lon"))))
               .withColumn("cell", (F.col("band") * 100000 + F.col("sector")).cast("int")))
    located = cut_lineage(located)

    # Lower bound (km) on the distance from each point to anything outside its cell.
    lat_lo = F.when(F.col("band") > 0, F.element_at(splits_col, F.greatest(F.col("band"), F.lit(1))))
    lat_hi = F.when(F.col("band") < n_bands - 1, F.try_element_at(splits_col, F.col("band") + 1))
    # The outer sectors of a split band end at the date line; a whole band has no edge there.
    split = F.col("n_sectors") > 1
    lon_lo = F.when(F.col("sector") > 0, F.try_element_at(F.col("lon_splits"), F.greatest(F.col("sector"), F.lit(1)))
                    ).when(split, F.lit(-180.0))
    lon_hi = F.when(F.col("sector") < F.col("n_sectors") - 1, F.try_element_at(F.col("lon_splits"), F.col("sector") + 1)
                    ).when(split, F.lit(180.0))

    def to_meridian(edge: Column) -> Column:
        dl = F.abs(F.radians(F.col("lon") - edge))
        pole = F.lit(math.pi / 2) - F.abs(F.radians(F.col("lat")))
        return F.when(dl <= math.pi / 2, F.asin(F.sin(dl) * F.cos(F.radians(F.col("lat"))))).otherwise(pole)

    bound = F.least(
        F.radians(F.col("lat") - lat_lo), F.radians(lat_hi - F.col("lat")),
        to_meridian(lon_lo), to_meridian(lon_hi)) * EARTH_RADIUS_KM
    located = located.withColumn("bound_km", F.coalesce(bound, F.lit(float("inf"))))

    def local(key, pdf):
        d, i = _nearest_among(pdf["lat"].values, pdf["lon"].values, pdf["lat"].values, pdf["lon"].values,
                              pdf["code"].values)
        ok = i >= 0
        out = pd.DataFrame({"cell": pdf["cell"].values, "lat": pdf["lat"].values, "lon": pdf["lon"].values})
        out["nearest_lat"] = np.where(ok, pdf["lat"].values[np.maximum(i, 0)], np.nan)
        out["nearest_lon"] = np.where(ok, pdf["lon"].values[np.maximum(i, 0)], np.nan)
        out["nearest_code"] = np.where(ok, pdf["code"].values[np.maximum(i, 0)], None)
        out["distance_km"] = np.where(ok, d, np.nan)
        return out

    inside = located.select("cell", "lat", "lon", "code").groupBy("cell").applyInPandas(local, _RESULT_SCHEMA)
    inside = inside.withColumn("distance_km", F.when(~F.isnan("distance_km"), F.col("distance_km")))
    checked = located.join(inside.drop("cell"), ["lat", "lon"], "left")
    final = F.col("distance_km").isNotNull() & (F.col("distance_km") < F.col("bound_km"))
    open_points = checked.where(~final).select(
        "lat", "lon", "cell", F.coalesce("distance_km", F.lit(math.pi * EARTH_RADIUS_KM)).alias("radius_km"))

    # Requests: every other cell that the search cap of an open point reaches.
    r_deg = F.degrees(F.col("radius_km") / EARTH_RADIUS_KM)
    band_lo = F.size(F.filter(splits_col, lambda s: s <= F.col("lat") - r_deg))
    band_hi = F.size(F.filter(splits_col, lambda s: s <= F.col("lat") + r_deg))
    requests = open_points.withColumn("band", F.explode(F.sequence(band_lo, band_hi))).join(sectors, "band")
    cap_has_pole = (F.abs(F.col("lat")) + r_deg) >= 90
    span = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.col("radius_km") / EARTH_RADIUS_KM)
                                    / F.cos(F.radians(F.col("lat"))))))
    wraps = cap_has_pole | (F.col("lon") - span < -180) | (F.col("lon") + span > 180)
    sec_lo = F.when(wraps, F.lit(0)).otherwise(F.size(F.filter("lon_splits", lambda s: s <= F.col("lon") - span)))
    sec_hi = F.when(wraps, F.col("n_sectors") - 1).otherwise(
        F.size(F.filter("lon_splits", lambda s: s <= F.col("lon") + span)))
    requests = (requests.withColumn("sector", F.explode(F.sequence(sec_lo, sec_hi)))
                .withColumn("target", (F.col("band") * 100000 + F.col("sector")).cast("int"))
                .where(F.col("target") != F.col("cell"))
                .select(F.col("target").alias("cell"), "lat", "lon"))

    def answer(key, asks, cands):
        if asks.empty:
            return pd.DataFrame(columns=["cell", "lat", "lon", "nearest_lat", "nearest_lon", "nearest_code",
                                         "distance_km"])
        d, i = _nearest_among(asks["lat"].values, asks["lon"].values, cands["c_lat"].values, cands["c_lon"].values,
                              cands["c_code"].values)
        ok = i >= 0
        out = pd.DataFrame({"cell": asks["cell"].values, "lat": asks["lat"].values, "lon": asks["lon"].values})
        if len(cands) == 0:
            ok = np.zeros(len(asks), dtype=bool)
            i = np.zeros(len(asks), dtype=int)
            cands = pd.DataFrame({"c_lat": [np.nan], "c_lon": [np.nan], "c_code": [None]})
        out["nearest_lat"] = np.where(ok, cands["c_lat"].values[np.maximum(i, 0)], np.nan)
        out["nearest_lon"] = np.where(ok, cands["c_lon"].values[np.maximum(i, 0)], np.nan)
        out["nearest_code"] = np.where(ok, cands["c_code"].values[np.maximum(i, 0)], None)
        out["distance_km"] = np.where(ok, d, np.nan)
        return out

    residents = located.select(F.col("cell").alias("c_cell"), F.col("lat").alias("c_lat"),
                               F.col("lon").alias("c_lon"), F.col("code").alias("c_code"))
    answered = (requests.groupBy("cell").cogroup(residents.groupBy("c_cell"))
                .applyInPandas(answer, _RESULT_SCHEMA))
    candidates = (inside.unionByName(answered)
                  .where(~F.isnan("distance_km") & F.col("nearest_code").isNotNull()))
    best = candidates.groupBy("lat", "lon").agg(
        F.min(F.struct("distance_km", "nearest_code", "nearest_lat", "nearest_lon")).alias("b"))
    return located.select("lat", "lon", "code").join(best, ["lat", "lon"]).select(
        "lat", "lon", "code", F.col("b.nearest_code").alias("nearest_code"),
        F.col("b.distance_km").alias("distance_km"))


def nearest_stores(stores: DataFrame, capacity: int = CELL_CAPACITY) -> DataFrame:
    """store_code, nearest_store_code and distance_km for every store that has another store."""
    placed = stores.select("store_code", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).where(
        F.col("store_code").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_place = placed.groupBy("lat", "lon").agg(F.min("store_code").alias("code"), F.count(F.lit(1)).alias("n"))
    # Stores sharing a location: the nearest is the smallest other code there, at distance 0.
    second = (placed.join(per_place, ["lat", "lon"]).where(F.col("store_code") != F.col("code"))
              .groupBy("lat", "lon").agg(F.min("store_code").alias("second")))
    shared = (placed.join(per_place.where(F.col("n") > 1), ["lat", "lon"]).join(second, ["lat", "lon"])
              .select("store_code", F.when(F.col("store_code") == F.col("code"), F.col("second"))
                      .otherwise(F.col("code")).alias("nearest_store_code"), F.lit(0.0).alias("distance_km")))
    alone = placed.join(per_place.where(F.col("n") == 1).select("lat", "lon", "code"), ["lat", "lon"])
    nearest = nearest_locations(per_place.select("lat", "lon", "code"), capacity)
    single = alone.join(nearest.select("lat", "lon", "nearest_code", "distance_km"), ["lat", "lon"]).select(
        "store_code", F.col("nearest_code").alias("nearest_store_code"), "distance_km")
    return shared.unionByName(single)


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [(F.cos(p) * F.cos(l)).alias("x"), (F.cos(p) * F.sin(l)).alias("y"), F.sin(p).alias("z")]


def location_clusters(stores: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 42) -> DataFrame:
    """Stores grouped into ``k`` regions by k-means on the unit sphere, with region centres."""
    placed = stores.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "store_code", "country_code", "latitude", "longitude", *_unit_vector(F.col("latitude"), F.col("longitude")))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_features").transform(placed)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster_id", maxIter=50).fit(features)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    centre_df = stores.sparkSession.createDataFrame(centres, "cluster_id int, cx double, cy double, cz double")
    centre_df = centre_df.select(
        "cluster_id",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"))
    assigned = model.transform(features).withColumn("cluster_id", F.col("cluster_id").cast("int"))
    out = assigned.join(F.broadcast(centre_df), "cluster_id")
    return out.select("store_code", "country_code", "latitude", "longitude", "cluster_id", "centre_latitude",
                      "centre_longitude",
                      haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"),
                                   F.col("centre_longitude")).alias("distance_to_centre_km"))


def nearest_store(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For each store, its nearest other store and the great-circle distance."""
    return nearest_stores(open_warehouse(spark, source_dir, warehouse).stores)


def store_location_clusters(spark: SparkSession, source_dir: str, k: int = DEFAULT_CLUSTERS,
                            warehouse: str | None = None) -> DataFrame:
    """Stores clustered into regional groups for territory planning."""
    return location_clusters(open_warehouse(spark, source_dir, warehouse).stores, k)
