"""The paged store API as a Spark Python data source, fetched on the executors.

``spark.read.format("store_api")`` with options:

* ``endpoint`` - URL of the record endpoint; record ``i`` is ``<endpoint>/<i>``
  (a missing ``/`` is added);
* ``count_endpoint`` - URL answering ``{"number_stores": n}``, or ``count`` - n itself;
* ``stores_per_partition`` - size of the store-number ranges fetched in parallel;
* ``retries``, ``timeout``, ``time_limit`` - per-request retries of failed responses,
  seconds per request, seconds per store in total;
* ``header.<name>`` - request headers such as an API key; they are sent, never logged.

The output is the response log: ``store_index``, ``status``, ``fetched_at``,
``body``; one row per response received, retries included. ``store_api.latest_successful``
resolves it into one record per store and fails for a store that never answered 200.
Any URL scheme ``urllib`` opens works, including ``file:`` for offline use.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Code in this module runs inside Python workers; ship it by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_SCHEMA = "store_index bigint, status int, fetched_at timestamp_ntz, body string"
ANSWER_SCHEMA = "store_index bigint, requests bigint, status int, fetched_at timestamp_ntz, body string"


def _get(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError) as err:
        return 404 if isinstance(getattr(err, "reason", err), FileNotFoundError) else 503, json.dumps(
            {"message": type(err).__name__})


def _responses(url: str, headers: dict, retries: int, timeout: float, time_limit: float):
    """``(status, fetched_at, body)`` of every request for ``url``, until one succeeds or none is left."""
    deadline = time.monotonic() + time_limit
    for attempt in range(retries + 1):
        status, body = _get(url, headers, timeout)
        yield status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body
        if status == 200 or time.monotonic() >= deadline:
            break
        time.sleep(min(2 ** attempt * 0.1, max(0.0, deadline - time.monotonic())))


class StoreRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class StoreApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"].rstrip("/") + "/"
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}
        self.per_partition = int(options.get("stores_per_partition", 100))
        self.retries = int(options.get("retries", 3))
        self.timeout = float(options.get("timeout", 10))
        self.time_limit = float(options.get("time_limit", 60))
        if "count" in options:
            self.count = int(options["count"])
        else:
            status, text = _get(options["count_endpoint"], self.headers, self.timeout)
            if status != 200:
                raise RuntimeError(f"store count request failed with status {status}")
            self.count = int(json.loads(text)["number_stores"])

    def partitions(self):
        step = max(1, self.per_partition)
        return [StoreRange(s, min(s + step, self.count)) for s in range(0, self.count, step)]

    def read(self, partition: StoreRange):
        for index in range(partition.start, partition.end):
            for response in _responses(f"{self.endpoint}{index}", self.headers, self.retries, self.timeout,
                                       self.time_limit):
                yield index, *response


class StoreApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "store_api"

    def schema(self) -> str:
        return LOG_SCHEMA

    def reader(self, schema):
        return StoreApiReader(self.options)


def fetch_store_log(spark: SparkSession, endpoint: str, count_endpoint: str | None = None,
                    count: int | None = None, headers: dict | None = None, **options) -> DataFrame:
    """Fetch every store record in parallel ranges; return the response log."""
    spark.dataSource.register(StoreApiDataSource)
    reader = spark.read.format("store_api").option("endpoint", endpoint)
    if count is not None:
        reader = reader.option("count", str(count))
    elif count_endpoint:
        reader = reader.option("count_endpoint", count_endpoint)
    else:
        raise ValueError("give count_endpoint or count")
    for name, value in (headers or {}).items():
        reader = reader.option(f"header.{name}", value)
    for name, value in options.items():
        reader = reader.option(name, str(value))
    return reader.load()


def web_api(endpoint: str, headers: dict | None = None, parallel: int = 64, retries: int = 3, timeout: float = 10,
            time_limit: float = 60):
    """The function with which ``store_fetch.fetch_stores`` asks the web API, ``parallel`` stores at a time.

    Each store is requested until it answers 200, at most ``retries`` times more than once.
    """
    def fetch(batches):
        import pyarrow as pa
        kinds = pa.schema([("store_index", pa.int64()), ("requests", pa.int64()), ("status", pa.int32()),
                           ("fetched_at", pa.timestamp("us")), ("body", pa.string())])
        for batch in batches:
            for index in batch.column(0).to_pylist():
                got = list(_responses(f"{endpoint.rstrip('/')}/{index}", headers or {}, retries, timeout, time_limit))
                yield pa.record_batch([[value] for value in (index, len(got), *got[-1])], schema=kinds)

    def ask(stores: DataFrame) -> DataFrame:
        return stores.repartition(parallel, "store_index").mapInArrow(fetch, ANSWER_SCHEMA)
    return ask
