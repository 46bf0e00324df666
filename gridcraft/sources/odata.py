"""Metering feeds from a remote OData service, one request per day, on executors.

A Python data source: each day of the requested range is one input partition, so
the requests run in parallel on the executors and nothing passes through the
driver.  The request carries the projection (``$select``), the row filter
(``$filter``) and the level at which the service adds readings up
(``AGGREGATION_LEVEL``), so the service does the pruning.  Equality filters of the Spark
query join the row filter (with ``spark.sql.python.filterPushdown.enabled``).
Responses are envelopes ``{"d": {"results": [{"__metadata": {...}, ...}]}}``; the
rows are unwrapped and ``__metadata`` dropped.

The fetch function is pluggable (option ``fetcher`` = ``module:function``):
``http_fetch`` calls the service; ``folder_fetch`` reads saved responses from a
shared folder (``day=YYYY-MM-DD/<page files>``, one envelope per line).

Usage::

    odata.register(spark)
    df = (spark.read.format("gridcraft_odata")
          .option("schema", "UTC_HOUR_TEXT_FULL string, READING_VALUE string")
          .option("start", "2024-01-01").option("end", "2024-01-31")
          .option("url", "https://service/feed").option("level", "HOUR")
          .load().where("PRICE_AREA_CODE = 'DK1'"))
"""

from __future__ import annotations

import importlib
import json
import re
import urllib.parse
import urllib.request
from collections.abc import Iterable
from datetime import date, timedelta

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition
from pyspark.sql.types import StructType


class DayRequest(InputPartition):
    """One request: the rows of one day."""

    def __init__(self, day: str):
        self.day = day


def day_range(start: str, end: str) -> list[str]:
    """Days from ``start`` to ``end``, both included, as ISO texts."""
    d0, d1 = date.fromisoformat(start), date.fromisoformat(end)
    return [(d0 + timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def http_fetch(day: str, options: dict) -> list[str]:
    """GET one day from the service with ``$select`` / ``$filter``; returns the
    response bodies (one per page, following ``__next`` links)."""
    params = {"$format": "json", "day": day}
    if options.get("select"):
        params["$select"] = options["select"]
    if options.get("filter"):
        params["$filter"] = options["filter"]
    if options.get("level"):
        params["AGGREGATION_LEVEL"] = options["level"]
    url = f"{options['url']}?{urllib.parse.urlencode(params)}"
    bodies = []
    while url:
        with urllib.request.urlopen(url, timeout=int(options.get("timeout", "240"))) as resp:
            body = resp.read().decode("utf-8")
        bodies.append(body)
        url = json.loads(body).get("d", {}).get("__next")
    return bodies


def folder_fetch(day: str, options: dict) -> list[str]:
    """Saved responses of one day from ``options['folder']`` (shared storage), filtered as the
    service would have done."""
    folder = options["folder"]
    store, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
    keep, out = _filter_test(options.get("filter")), []
    for found in sorted(store.get_file_info(fs.FileSelector(f"{path}/day={day}", allow_not_found=True)), key=lambda f: f.path):
        if found.type != fs.FileType.File or found.base_name.startswith(("_", ".")):
            continue
        with store.open_input_stream(found.path) as saved:
            for line in saved.read().decode("utf-8").splitlines():
                if line.strip():
                    out.append(json.dumps({"d": {"results": [r for r in records_of(line) if keep(r)]}}))
    return out


def records_of(body: str) -> list[dict]:
    """The records in a response's envelope."""
    envelope = json.loads(body)
    return (envelope.get("d") or {}).get("results") or (envelope.get("result") or {}).get("records") or []


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _filter_test(expr: str | None):
    """A row test for the simple ``$filter`` form ``FIELD eq 'value'``, joined by ``and``."""
    terms = re.findall(r"(\w+) eq '((?:[^']|'')*)'", expr or "")
    if " and ".join(f"{field} eq '{value}'" for field, value in terms) != (expr or ""):
        raise ValueError(f"unsupported filter {expr}")
    return lambda record: all(str(record.get(field)) == value.replace("''", "'") for field, value in terms)


class ODataFeedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = {"select": ",".join(schema.fieldNames()), **options}
        self.schema = schema

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Give equality tests of text columns to the service; return those it cannot take."""
        taken = [self.options["filter"]] if self.options.get("filter") else []
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and isinstance(f.value, str):
                taken.append(f"{f.attribute[0]} eq {quoted(f.value)}")
            else:
                yield f
        self.options["filter"] = " and ".join(taken)

    def partitions(self):
        return [DayRequest(d) for d in day_range(self.options["start"], self.options["end"])]

    def read(self, partition: DayRequest):
        module, func = self.options.get("fetcher", "gridcraft.sources.odata:http_fetch").split(":")
        fetch = getattr(importlib.import_module(module), func)
        names = self.schema.fieldNames()
        for body in fetch(partition.day, dict(self.options)):
            for record in records_of(body):
                yield tuple(None if record.get(n) is None else str(record.get(n)) for n in names)


class ODataFeedSource(DataSource):
    """Data source ``gridcraft_odata``: text columns named by option ``schema``."""

    @classmethod
    def name(cls) -> str:
        return "gridcraft_odata"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return ODataFeedReader(self.options, schema)


def register(spark) -> None:
    """Make the source known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ODataFeedSource)
