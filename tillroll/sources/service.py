"""The store-details web service: calling it, landing replies, parsing them.

Calls run on executors (``mapInPandas`` over a table of keys), with a
timeout and bounded retries per key.  Every reply is landed with its status
and arrival time before anything is parsed, so cleaning can rerun without
calling the service again and a stopped fetch resumes with the keys that
never succeeded.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import last_by

STORE_FIELDS = ("index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
                "opening_date", "store_type", "latitude", "country_code", "continent")
STORE_BODY_SCHEMA = ("index bigint, address string, longitude string, lat string, locality string, "
                     "store_code string, staff_numbers string, opening_date string, store_type string, "
                     "latitude string, country_code string, continent string")
REPLY_SCHEMA = "store_number bigint, fetched_at timestamp_ntz, status int, body string"
RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_get(url: str, headers: dict[str, str], timeout: float) -> tuple[int, str | None]:
    """One GET; returns (status, body text).  Network failures count as 503."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace") if err.fp else None
    except (urllib.error.URLError, TimeoutError, OSError):
        return 503, None


def fetch_records(keys: DataFrame, url_template: str, headers: dict[str, str] | None = None,
                  transport: Callable[[str, dict[str, str], float], tuple[int, str | None]] = http_get,
                  timeout: float = 10.0, max_attempts: int = 3, backoff: float = 0.5,
                  partitions: int | None = None, key_col: str = "store_number") -> DataFrame:
    """Call the service once per key (retrying transient failures) and return every reply.

    ``keys`` holds one column of keys.  ``partitions`` caps how many tasks
    call the service at once.  The result has one row per attempt:
    (store_number, fetched_at, status, body), ready to be landed.
    """
    headers = dict(headers or {})
    frame = keys.select(F.col(key_col).cast("bigint").alias("store_number"))
    if partitions:
        frame = frame.repartition(partitions)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["store_number"]:
                for attempt in range(max_attempts):
                    status, body = transport(url_template.format(key=int(key)), headers, timeout)
                    out.append((int(key), _dt.datetime.now(_dt.UTC).replace(tzinfo=None), int(status), body))
                    if status not in RETRY_STATUSES:
                        break
                    time.sleep(backoff * (2 ** attempt))
            yield pd.DataFrame(out, columns=["store_number", "fetched_at", "status", "body"])

    return frame.mapInPandas(call, REPLY_SCHEMA)


def parse_store_body(body) -> F.Column:
    """The reply's JSON object as a struct; junk or missing bodies give all-NULL fields."""
    return F.from_json(body, STORE_BODY_SCHEMA)


def latest_successes(replies: DataFrame) -> DataFrame:
    """One parsed row per store number: its latest status-200 reply by arrival time."""
    ok = replies.where(F.col("status") == 200).select("store_number", "fetched_at", "body")
    latest = last_by(ok, ["store_number"], ["fetched_at"])
    return latest.select("store_number", "fetched_at",
                         parse_store_body(F.col("body")).alias("_r")).select(
        "store_number", "fetched_at", *[F.col(f"_r.{f}").alias(f) for f in STORE_FIELDS])


def pending_keys(replies: DataFrame) -> DataFrame:
    """Store numbers none of whose replies succeeded, with attempts and the latest status."""
    per_key = replies.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
        F.max_by(F.col("status"), F.col("fetched_at")).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"))
    return per_key.where(F.col("_ok") == 0).drop("_ok")


def all_successful_bodies(replies: DataFrame) -> DataFrame:
    """Every status-200 reply parsed, in arrival order columns (for merges)."""
    ok = replies.where(F.col("status") == 200)
    return ok.select("store_number", "fetched_at", parse_store_body(F.col("body")).alias("_r")).select(
        "store_number", "fetched_at", *[F.col(f"_r.{f}").alias(f) for f in STORE_FIELDS])
