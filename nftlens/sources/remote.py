"""Calling throttling remote services from Spark tasks.

Lookups run inside ``mapInPandas`` over the distinct keys, so each key is
asked once however many rows share it.  The request budget is split evenly
between the tasks, and every call counts against it, retries included.
A transport is any object with ``get(key) -> (status, value)``, or None where
no reply comes; status is 'ok', 'throttled' or 'error'.  Retries back off
exponentially and stop after ``max_attempts``; failures come back as a status,
never as a stored error text.  Transports must be read-only because a retried
task repeats its requests.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.session import ship_package

LOOKUP_SCHEMA = "key string, value string, status string, attempts int"


@dataclass
class RetryPolicy:
    """When to ask again: ``max_attempts`` calls at most (None: as long as the
    service throttles), with growing delays between them."""

    max_attempts: int | None = 5
    base_delay: float = 0.5
    max_delay: float = 8.0

    def delay(self, attempt: int) -> float:
        return min(self.max_delay, self.base_delay * (2 ** (attempt - 1)))


class Pacer:
    """Lets one call pass every ``interval`` seconds."""

    def __init__(self, interval: float = 0.0, clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep):
        self.interval = interval
        self.clock = clock
        self.sleep = sleep
        self.next = float("-inf")

    @classmethod
    def shared(cls, requests_per_second: float | None, tasks: int) -> Pacer:
        """One task's part of a budget that ``tasks`` tasks share."""
        return cls(tasks / requests_per_second if requests_per_second else 0.0)

    def wait(self) -> None:
        now = self.clock()
        if now < self.next:
            self.sleep(self.next - now)
        self.next = max(now, self.next) + self.interval


class HttpJsonTransport:
    """GET ``url_template.format(key=...)`` and read one JSON field.

    ``extract(payload) -> (status, value)`` interprets the decoded body.
    Secrets such as API keys are passed in ``params`` by the caller (for
    example from its own environment) and never stored in plans or output.
    """

    def __init__(self, url_template: str, extract: Callable[[object], tuple[str, str | None]],
                 params: dict[str, str] | None = None, timeout: float = 10.0,
                 decode: Callable[[str], object] = json.loads):
        self.decode = decode
        self.url_template = url_template
        self.extract = extract
        self.params = params or {}
        self.timeout = timeout

    def get(self, key: str) -> tuple[str, str | None]:
        url = self.url_template.format(key=urllib.parse.quote(key, safe=""))
        if self.params:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(self.params)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return self.extract(self.decode(resp.read().decode("utf-8")))
        except urllib.error.HTTPError as e:
            return ("throttled" if e.code == 429 else "error"), None
        except (urllib.error.URLError, TimeoutError, ValueError):
            return "error", None


def call_with_retries(transport, key: str, policy: RetryPolicy,
                      sleep: Callable[[float], None] = time.sleep,
                      pacer: Pacer | None = None) -> tuple[str | None, str, int]:
    """Ask for one key until it answers, fails hard, or attempts run out.

    Returns ``(value, status, replies)``; status 'exhausted' means every allowed
    attempt was throttled, 'throttled' that no more replies came after that, and
    'missing' that none came at all.
    """
    attempts, last = 0, "missing"
    while policy.max_attempts is None or attempts < policy.max_attempts:
        if last == "throttled":
            sleep(policy.delay(attempts))
        if pacer is not None:
            pacer.wait()
        reply = transport.get(key)
        if reply is None:
            return None, last, attempts
        attempts += 1
        last, value = reply
        if last == "ok":
            return value, "ok", attempts
        if last != "throttled":
            return None, "error", attempts
    return None, "exhausted", attempts


def _lookup_partition(batches: Iterator[pd.DataFrame], make_transport, policy: RetryPolicy,
                      pacer: Pacer) -> Iterator[pd.DataFrame]:
    transport = None
    for batch in batches:
        rows = []
        for rec in batch.to_dict("records"):
            if transport is None:
                transport = make_transport()
            source = rec.get("_replay")
            t = transport(source) if callable(transport) else transport
            value, status, attempts = call_with_retries(t, rec["key"], policy, pacer=pacer)
            rows.append((rec["key"], value, status, attempts))
        yield pd.DataFrame(rows, columns=["key", "value", "status", "attempts"])


def rate_limited_lookup(keys: DataFrame, make_transport, policy: RetryPolicy | None = None,
                        requests_per_second: float | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Look up every distinct non-null ``key`` once through a throttled
    service, with bounded exponential backoff.

    ``requests_per_second`` is the budget of the whole job, split evenly
    across ``partitions`` tasks (by default as many as the session shuffles
    to).  ``make_transport()`` builds a transport inside each task
    (connections are never pickled).  If the frame carries a ``_replay``
    column, ``make_transport()`` must return a factory taking that value (used
    to replay recorded answers).
    """
    spark = keys.sparkSession
    ship_package(spark)
    policy = policy or RetryPolicy()
    distinct = keys.where(F.col("key").isNotNull()).dropDuplicates(["key"])
    if requests_per_second or partitions:
        partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct = distinct.repartition(partitions, "key")
    return distinct.mapInPandas(
        lambda it: _lookup_partition(it, make_transport, policy, Pacer.shared(requests_per_second, partitions or 1)),
        LOOKUP_SCHEMA)


class ReplayTransport:
    """Serves a key's recorded answers in order, one per call, and then no
    more: used to re-run the retry policy over logged lookups."""

    def __init__(self, answers):
        self.answers = list(answers or [])
        self.i = 0

    def get(self, key: str) -> tuple[str, str | None] | None:
        if self.i >= len(self.answers):
            return None
        status, value = self.answers[self.i]
        self.i += 1
        return status, value


def replay_factory():
    """Transport factory for frames whose ``_replay`` column holds the
    recorded ``(status, value)`` attempts of each key."""
    def make(recorded):
        return ReplayTransport([(r["status"], r["value"]) for r in (recorded if recorded is not None
                                                                    else [])])
    return make
