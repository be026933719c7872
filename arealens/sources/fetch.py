"""Fetching survey answers from the live service, spread over executors.

Each request row (from ``request_urls``) is sent by an executor task through
a *transport*: a picklable function ``(request: dict, timeout: float) ->
(status, body)``. Every attempt is landed as its own row, so retries are
visible downstream. Transient answers (no connection, 429, 5xx) are retried
with exponential backoff up to ``max_attempts``. The number of partitions
caps how many requests run at once, and ``requests_per_second`` caps the
rate of each task, so the service sees at most partitions x that rate.

The fetched rows are checkpointed to the shared folder right away: if an
executor is lost later, Spark rebuilds from the checkpoint instead of asking
the service again. The API key is read from the environment on the
executor and never written to a column, a log line or an error text.
"""

from __future__ import annotations

import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.operators.positions import with_positions
from arealens.schema import RESPONSE_SCHEMA
from arealens.session import shared_dir
from arealens.sources.store import TableStore, Written

# Tasks run this module's functions; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[dict, float], tuple]

API_KEY_VARIABLE = "SURVEY_API_KEY"
# Low bits of a response id that number the answers of a run.
POSITION_BITS = 36

FETCHED_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
])


def http_transport(request: dict, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with the variable list and geography selector as query parameters."""
    params = {"get": request["get_list"], "for": request["geo"]}
    key = os.environ.get(API_KEY_VARIABLE)
    if key:
        params["key"] = key
    url = request["url"] + "?" + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError):
        return None, None


def _transient(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _fetch_partition(transport: Transport, max_attempts: int, timeout: float, backoff: float,
                     requests_per_second: float | None
                     ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    gap = 1.0 / requests_per_second if requests_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                for attempt in range(1, max_attempts + 1):
                    wait = last + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    try:
                        status, body = transport(request, timeout)
                    except Exception:
                        status, body = None, None
                    out.append((request["area_code"], request["year"], request["endpoint"], attempt,
                                status, body, pd.Timestamp.now(tz="UTC").tz_localize(None)))
                    if not _transient(status):
                        break
                    if attempt < max_attempts and backoff > 0:
                        time.sleep(backoff * 2 ** (attempt - 1))
            frame = pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())
            frame["year"] = frame["year"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("Int32")
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return run


def fetch_responses(requests: DataFrame, run_id: int, transport: Transport = http_transport,
                    partitions: int | None = None, max_attempts: int = 3, timeout: float = 30.0,
                    backoff: float = 1.0, requests_per_second: float | None = None) -> DataFrame:
    """Send every request and land each attempt as a response row of the landing schema.

    Response ids are ``run_id`` in the high bits and the answer's position
    among all of the run in the low bits, so no two answers share an id.
    """
    if not 0 <= run_id < 1 << 63 - POSITION_BITS:
        raise ValueError(f"run_id {run_id} doesn't fit beside {POSITION_BITS} bits of position")
    shared_dir(requests.sparkSession)
    spread = requests.repartition(partitions) if partitions else requests
    fetched = spread.mapInPandas(
        _fetch_partition(transport, max_attempts, timeout, backoff, requests_per_second), FETCHED_SCHEMA
    ).checkpoint(eager=True)
    numbered = with_positions(fetched, ["area_code", "year", "endpoint", "attempt", "fetched_at"], name="position")
    return numbered.select(
        (F.lit(run_id << POSITION_BITS) + F.col("position")).alias("response_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "area_code", "year", "endpoint", "attempt", "status", "body", "fetched_at",
        F.localtimestamp().alias("landed_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RESPONSE_SCHEMA.fields])


def land_responses(fetched: DataFrame, store: TableStore, table: str = "survey_responses") -> Written:
    """Append fetched answers to the landing table in one commit, creating it if absent.

    Downstream decoding reads the landed rows, never the service, so a rerun
    of decoding or a lost executor never repeats a request.
    """
    store.create(table, RESPONSE_SCHEMA)
    return store.append(table, fetched)
