"""Distributed readers for the two indicator web APIs, built on the Python Data Source API.

* ``gapwise_odata`` (estimates): one request per indicator and batch of countries, with the countries
  sent as an OR-chain ``$filter`` on ``SpatialDim``. The response's ``value`` array holds the records;
  a response without it yields nothing. There is no paging.
* ``gapwise_paged`` (surveys): pages of ``perpage`` records from page 1, concatenating ``Data``, until
  ``TotalPages`` is reached or a page comes back empty. A missing, null or zero ``TotalPages`` counts
  as one page.

Each indicator (and country batch) is one input partition, fetched on an executor, so indicators are
read in parallel. Every request is retried: ``attempts`` tries (default 3) with ``timeout`` seconds each
(default 60) and a fixed ``pause`` between them (default 5 s); any error is retried and the last
failure fails the task. Spark may also retry a failed task, which repeats its requests, so land the
fetched rows once (:func:`gapwise.sources.snapshots.sink_raw_snapshot`) rather than reading twice.

Rows are ``(indicator_code, batch, row_pos, record, fetched_at)``: the country batch, the record's
position in that batch's response, its JSON text, and the UTC time the partition was fetched.

The HTTP call is pluggable: option ``transport`` names a factory ``module:function`` importable on the
executors; it is called with option ``transport_arg`` and returns ``get(url, params, timeout) -> dict``.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import batched, chain, takewhile

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ROW_SCHEMA = "indicator_code string, batch int, row_pos int, record string, fetched_at string"


def http_transport(_arg: str | None = None):
    """The default transport: an HTTP GET returning the decoded JSON body."""

    def get(url: str, params: dict, timeout: float) -> dict:
        query = urllib.parse.urlencode(params)
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
            return json.loads(response.read().decode("utf-8"))

    return get


def resolve_transport(spec: str, arg: str | None):
    module_name, _, attr = spec.partition(":")
    factory = getattr(importlib.import_module(module_name), attr)
    return factory(arg)


def _csv(text: str | None) -> list[str]:
    return [t for t in (text or "").split(",") if t]


@dataclass
class _Options:
    base_url: str
    indicators: list[str]
    countries: list[str]
    attempts: int
    timeout: float
    pause: float
    transport: str
    transport_arg: str | None
    batch: int
    per_page: int

    @classmethod
    def parse(cls, options: dict) -> "_Options":
        countries = _csv(options.get("countries"))
        return cls(
            base_url=options.get("base_url", "").rstrip("/"),
            indicators=_csv(options.get("indicators")),
            countries=countries,
            attempts=int(options.get("attempts", 3)),
            timeout=float(options.get("timeout", 60)),
            pause=float(options.get("pause", 5)),
            transport=options.get("transport", "gapwise.sources.webapi:http_transport"),
            transport_arg=options.get("transport_arg"),
            batch=int(options.get("country_batch", max(len(countries), 1))),
            per_page=int(options.get("per_page", 1000)),
        )


class Client:
    """Requests to one API root; a request that fails is sent again after a pause, as often as the options allow."""

    def __init__(self, options: _Options):
        self.options = options
        self.get = resolve_transport(options.transport, options.transport_arg)

    def __call__(self, path: str, **params) -> dict:
        url = f"{self.options.base_url}/{path}"
        pauses = [self.options.pause] * (self.options.attempts - 1)
        while True:
            try:
                return self.get(url, params, self.options.timeout)
            except Exception as error:
                if not pauses:
                    error.add_note(f"no answer from {url} in {self.options.attempts} tries")
                    raise
                time.sleep(pauses.pop())


class IndicatorPartition(InputPartition):
    def __init__(self, indicator_code: str, countries: list[str], batch: int):
        super().__init__((indicator_code, tuple(countries), batch))
        self.indicator_code = indicator_code
        self.countries = countries
        self.batch = batch


_record_text = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode

#: Records that are turned into a batch at a time.
BATCH_RECORDS = 1000
_ROW_TYPES = {"indicator_code": pa.string(), "batch": pa.int32(), "row_pos": pa.int32(), "record": pa.string(), "fetched_at": pa.string()}


def _row_batches(partition: IndicatorPartition, records: Iterable, fetched_at: str) -> Iterator[pa.RecordBatch]:
    """The rows of a partition's records, numbered from 0; only one batch of them is held at a time."""
    first = 0
    for some in batched(records, BATCH_RECORDS):
        size = len(some)
        columns = [
            [partition.indicator_code] * size, [partition.batch] * size, range(first, first + size), map(_record_text, some), [fetched_at] * size
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ROW_TYPES.values())], list(_ROW_TYPES))
        first += size


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


class _ODataReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opts = _Options.parse(options)

    def partitions(self):
        o = self.opts
        batches = [o.countries[i : i + o.batch] for i in range(0, len(o.countries), o.batch)] or [[]]
        return [IndicatorPartition(code, batch, n) for code in o.indicators for n, batch in enumerate(batches)]

    def read(self, partition: IndicatorPartition):
        countries = " or ".join(f"SpatialDim eq '{c}'" for c in partition.countries)
        fetched_at = _now()
        answer = Client(self.opts)(partition.indicator_code, **({"$filter": countries} if countries else {}))
        return _row_batches(partition, answer.get("value") or (), fetched_at)


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opts = _Options.parse(options)

    def partitions(self):
        return [IndicatorPartition(code, self.opts.countries, 0) for code in self.opts.indicators]

    def read(self, partition: IndicatorPartition):
        client, fetched_at = Client(self.opts), _now()
        fixed = {"indicatorIds": partition.indicator_code, "countryIds": ",".join(partition.countries), "f": "json"}

        def fetch(number: int) -> dict:
            return client("data", **fixed, perpage=self.opts.per_page, page=number)

        # The first page tells how many there are; the rest are asked for one by one until one is empty.
        first = fetch(1)
        pages = chain([first], map(fetch, range(2, (first.get("TotalPages") or 1) + 1)))
        records = chain.from_iterable(takewhile(bool, (page.get("Data") for page in pages)))
        return _row_batches(partition, records, fetched_at)


class ODataIndicatorSource(DataSource):
    """Estimates web API reader; options: base_url, indicators, countries, country_batch, retries."""

    @classmethod
    def name(cls) -> str:
        return "gapwise_odata"

    def schema(self) -> str:
        return ROW_SCHEMA

    def reader(self, schema):
        return _ODataReader(self.options)


class PagedIndicatorSource(DataSource):
    """Survey web API reader; options: base_url, indicators, countries, per_page, retries."""

    @classmethod
    def name(cls) -> str:
        return "gapwise_paged"

    def schema(self) -> str:
        return ROW_SCHEMA

    def reader(self, schema):
        return _PagedReader(self.options)


def register(spark) -> None:
    """Make both readers available as ``spark.read.format('gapwise_odata' | 'gapwise_paged')``."""
    spark.dataSource.register(ODataIndicatorSource)
    spark.dataSource.register(PagedIndicatorSource)
