"""A Spark data source that pages through a complaint search API, one partition per window.

``spark.read.format("complaint_search")`` plans one input partition per
30-day window of the requested range, so windows are fetched in parallel
by the executors; the ``parallelism`` option caps the number of concurrent
fetching tasks to spare the API, each task then taking several windows in
turn, and ``retries`` with ``retry_wait`` retry failed attempts with
exponential backoff. Each partition requests pages of ``size`` records at
offsets 0, size, 2*size, ... until a page comes back short (or fails), and
yields one row per HTTP request in the landed ``responses`` layout: the
raw status and body, or the network error. Parsing is left to the ingest
jobs, which read the landed rows, so a fetch runs once and every later step
works from the same copy.

Requests carry ``frm``, ``size``, ``date_received_min``,
``date_received_max`` and ``product``. The transport is pluggable: the
``transport`` option names a factory ``"module:attribute"`` importable on
the executors that receives the options and returns a callable
``(params) -> (status, body)``; it may raise to signal a network error.
The default transport uses ``urllib`` against the ``url`` option.

``spark.readStream.format("complaint_search")`` asks for all windows again and
again. Its offset is the number of polls made, which Spark keeps in the
stream's checkpoint, so a restarted stream goes on with the next poll.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from complaintlens.functions.dates import DEFAULT_END, DEFAULT_START, WINDOW_DAYS, window_plan

RESPONSE_DDL = (
    "request_id bigint, batch_id int, window_start date, window_end date, frm int, size int, "
    "requested_at timestamp, status int, body string, network_error string"
)

Transport = Callable[[dict], tuple[int, str]]


def http_transport(options: dict) -> Transport:
    """GET ``url`` with the request parameters; non-2xx statuses are returned with their body."""
    url = options["url"]
    timeout = float(options.get("timeout", "60"))

    def get(params: dict) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")

    return get


def load_transport(options: dict) -> Transport:
    spec = options.get("transport")
    if not spec:
        return http_transport(options)
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)(options)


def hit_count(body: str | None) -> int | None:
    """Number of hits in a response body, or None when the body is not a well-formed page."""
    try:
        doc = json.loads(body)
        hits = doc["hits"]["hits"]
        return len(hits) if isinstance(hits, list) else None
    except (TypeError, ValueError, KeyError):
        return None


class WindowPartition(InputPartition):
    """The windows one task fetches, one after another: (batch_id, start, end) each."""

    def __init__(self, windows: list[tuple[int, dt.date, dt.date]]):
        super().__init__([w[0] for w in windows])
        self.windows = windows


class ComplaintSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.size = int(self.options.get("size", "1000"))
        self.max_pages = int(self.options.get("max_pages", "0"))
        self.retries = int(self.options.get("retries", "0"))
        self.product = self.options.get("product", "Credit card")
        self.retry_wait = float(self.options.get("retry_wait", "0"))

    def partitions(self) -> list[InputPartition]:
        """One partition per window, or ``parallelism`` partitions sharing the windows to spare the API."""
        start = self.options.get("start", DEFAULT_START)
        end = self.options.get("end", DEFAULT_END)
        days = int(self.options.get("window_days", str(WINDOW_DAYS)))
        windows = window_plan(start, end, days)
        if not windows:
            return [WindowPartition([])]
        n = min(len(windows), int(self.options.get("parallelism", "0")) or len(windows))
        return [WindowPartition(windows[i::n]) for i in range(n)]

    def read(self, partition: WindowPartition, first_id: int = 0) -> Iterator[tuple]:
        """Answers for the partition's windows; request ids count on from ``first_id`` and the window's own number."""
        get = load_transport(self.options)
        for window in partition.windows:
            yield from self._read_window(get, first_id, *window)

    def _read_window(self, get: Transport, first_id: int, batch_id: int, start: dt.date, end: dt.date) -> Iterator[tuple]:
        """Pages of one window until a short page; failed attempts are retried with exponential backoff."""
        request = 0
        frm = 0
        pages = 0
        while True:
            params = {
                "frm": frm,
                "size": self.size,
                "date_received_min": start.isoformat(),
                "date_received_max": end.isoformat(),
                "product": self.product,
            }
            count = None
            for attempt in range(self.retries + 1):
                if attempt and self.retry_wait:
                    time.sleep(self.retry_wait * 2 ** (attempt - 1))
                request += 1
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = None, None, None
                try:
                    status, body = get(params)
                except Exception as e:
                    error = f"{type(e).__name__}: {e}" if str(e) == "" else str(e)
                rid = first_id + batch_id * 1_000_000 + request
                yield (rid, batch_id, start, end, frm, self.size, at, status, body, error)
                if status is not None and 200 <= status < 300:
                    count = hit_count(body)
                    if count is not None:
                        break
            pages += 1
            if count is None or count < self.size or (self.max_pages and pages >= self.max_pages):
                return
            frm += self.size


class PollPartition(InputPartition):
    """What one task asks for in poll number ``poll``."""

    def __init__(self, poll: int, share: InputPartition):
        super().__init__([poll, share.value])
        self.poll = poll
        self.share = share


class ApiPolls:
    """Polls of the live API: one every ``poll_seconds`` since ``first_poll`` (seconds since 1970), up to ``polls`` in all.

    Polls missed while no stream ran are made up for by a single one.
    """

    def __init__(self, options: dict):
        self.options = options
        self.reader = ComplaintSearchReader(options)

    def due(self) -> int:
        waited = time.time() - float(self.options["first_poll"])
        made = int(waited // float(self.options.get("poll_seconds", "3600"))) + 1
        return max(0, min(made, int(self.options.get("polls", made))))

    def partitions(self, first: int, end: int) -> list[InputPartition]:
        return [PollPartition(end - 1, share) for share in self.reader.partitions()] if end > first else []

    def answers(self, partition: PollPartition) -> Iterator[tuple]:
        return self.reader.read(partition.share, (partition.poll + 1) * 1_000_000_000_000)


class ComplaintPollReader(DataSourceStreamReader):
    """A stream of polls. The ``poller`` option names another class than ``ApiPolls`` to ask, as ``"module:attribute"``."""

    def __init__(self, options: dict):
        module, _, attr = options.get("poller", "complaintlens.sources.api:ApiPolls").partition(":")
        self.polls = getattr(importlib.import_module(module), attr)(dict(options))

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        return {"polls": self.polls.due()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.polls.partitions(start["polls"], end["polls"])

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.polls.answers(partition)


class ComplaintSearchSource(DataSource):
    """Options: url or transport, start, end, product, size, max_pages, retries, retry_wait, parallelism, window_days.

    Streams also take first_poll, poll_seconds and polls; see ``ApiPolls``.
    """

    @classmethod
    def name(cls) -> str:
        return "complaint_search"

    def schema(self) -> str:
        return RESPONSE_DDL

    def reader(self, schema) -> DataSourceReader:
        return ComplaintSearchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ComplaintPollReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ComplaintSearchSource)


def fetch_pages(spark: SparkSession, **options: str):
    """Landed response rows for every window of the range, fetched in parallel."""
    register(spark)
    reader = spark.read.format("complaint_search")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def poll_pages(spark: SparkSession, **options: str):
    """A stream of response rows from polling every window of the range."""
    register(spark)
    return spark.readStream.format("complaint_search").options(**{k: str(v) for k, v in options.items()}).load()
