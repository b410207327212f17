"""The client of the paged feed service. It runs inside tasks, each of which reads one lane of a feed.

Pages carry no total count, so the offsets are dealt out in advance: of ``lanes`` lanes, lane ``n`` reads the pages
``n``, ``n + lanes``, and so on, until it meets an empty one.
"""

from __future__ import annotations

import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException

from pyspark import cloudpickle

# Tasks receive this module with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The form in which the service takes the bounds of a read.
_TIME_BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"

# Client errors that may pass: request timeout and too many requests.
_RETRYABLE_CLIENT_ERRORS = (408, 429)


@dataclass(frozen=True)
class FeedSelection:
    """A feed and the bounds on order time, if any, within which to read it."""

    feed_name: str
    from_ts: datetime | None = None
    to_ts: datetime | None = None


@dataclass(frozen=True)
class Response:
    """One answer of the service. ``record_count`` is None unless it is a good page."""

    page_offset: int
    attempt: int
    http_status: int | None
    body: str | None
    record_count: int | None


# Takes a selection, an offset and a limit; gives the status and the body, both None if no answer came.
Service = Callable[[FeedSelection, int, int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpService:
    """The service at ``base_url``. Credentials go into ``headers``, which are never printed or sent on a redirect."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    sort_field: str = "id"
    sort_direction: str = "asc"
    timeout_seconds: float = 30.0

    def url(self, selection: FeedSelection, offset: int, limit: int) -> str:
        query = {
            "sort_field": self.sort_field,
            "sort_direction": self.sort_direction,
            "limit": limit,
            "offset": offset,
        }
        bounds = {"from": selection.from_ts, "to": selection.to_ts}
        query.update(
            {
                name: bound.strftime(_TIME_BOUND_FORMAT)
                for name, bound in bounds.items()
                if bound
            }
        )
        return f"{self.base_url.rstrip('/')}/{urllib.parse.quote(selection.feed_name)}?{urllib.parse.urlencode(query)}"

    def __call__(
        self, selection: FeedSelection, offset: int, limit: int
    ) -> tuple[int | None, str | None]:
        request = urllib.request.Request(self.url(selection, offset, limit))
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as answer:
                return answer.status or 200, answer.read().decode(errors="replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PagingConfig:
    """How to read: ``lanes`` requests at a time, each tried up to ``attempts`` times with doubling waits."""

    page_size: int = 50
    lanes: int = 8
    attempts: int = 4
    first_wait_seconds: float = 1.0


def _count_records(status: int | None, body: str | None) -> int | None:
    try:
        records = json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
    is_page = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_page else None


def _ask(
    service: Service,
    paging: PagingConfig,
    selection: FeedSelection,
    offset: int,
    limit: int,
) -> list[Response]:
    """All answers to one request: up to the first good page, a lasting refusal or the last attempt."""
    answers = []
    for attempt in range(paging.attempts):
        if attempt:
            time.sleep(paging.first_wait_seconds * 2 ** (attempt - 1))
        status, body = service(selection, offset, limit)
        answers.append(
            Response(offset, attempt, status, body, _count_records(status, body))
        )
        is_refused = (
            status is not None
            and 400 <= status < 500
            and status not in _RETRYABLE_CLIENT_ERRORS
        )
        if answers[-1].record_count is not None or is_refused:
            break
    return answers


def read_lane(
    service: Service,
    paging: PagingConfig,
    selection: FeedSelection,
    lane: int,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Response]:
    """Every response, failed ones too, of one lane of the offsets from ``start`` up to ``stop`` or the feed's end.

    After a short page the lane asks for the rest of that page, so the lanes leave no gap between them. The lane
    breaks off at a request that fails for good; its last response then has no ``record_count``.
    """
    for offset in itertools.count(
        start + lane * paging.page_size, paging.lanes * paging.page_size
    ):
        if stop is not None and offset >= stop:
            return
        page_end = (
            offset + paging.page_size
            if stop is None
            else min(offset + paging.page_size, stop)
        )
        while offset < page_end:
            answers = _ask(service, paging, selection, offset, page_end - offset)
            yield from answers
            if not answers[-1].record_count:
                return
            offset += answers[-1].record_count
