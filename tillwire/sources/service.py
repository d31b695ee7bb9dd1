"""The request-reply interface used for delivery to the central service, and its HTTP client."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from tillwire import __version__

# The endpoint and headers of the central service's protocol.
_ENDPOINT = "syncService"
_HEADERS = {
    "Content-Type": "application/json;charset=UTF-8",
    "Accept": "application/json",
    "Accept-Charset": "UTF-8",
    "sync-service-client": f"tillwire_{__version__}",
}


class Request(NamedTuple):
    """A service request; ``repeat`` is the number of previous attempts in this phase."""

    source_id: int
    phase: str
    entry_id: int | None
    body: str
    repeat: int = 0
    context: Any = None


class Reply(NamedTuple):
    """A raw service reply; ``seq`` is set if it was replayed from a recording."""

    content_type: str | None = None
    body: str | None = None
    replied_at: datetime | None = None
    seq: int | None = None


@dataclass(frozen=True)
class Service:
    """A backend that handles service requests.

    Attributes:
        send: runs on the executors; returns the reply, or None if no reply was received.
        prepare: an optional hook that may add a ``context`` column to a phase's requests, which ``send`` receives
            as ``Request.context``. Called with the requests, the phase and the maximum attempts per request.
        live: whether sending has side effects outside Spark.
        connections: the maximum number of tills for which a task calls ``send`` concurrently, one thread each.
    """

    send: Callable[[Request], Reply | None]
    prepare: Callable[[DataFrame, str, int], DataFrame] | None = None
    live: bool = True
    connections: int = 1


class HttpSender:
    """Thread-safe client for POST requests. Connections are pooled and reused until they fail."""

    def __init__(
        self, url: str, timeout: float, headers: Mapping[str, str] | None = None
    ) -> None:
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.netloc:
            raise ValueError(f"{url!r} is not an http or https address")
        self._secure = parsed_url.scheme == "https"
        self._host = parsed_url.netloc
        self._path = f"{parsed_url.path.rstrip('/')}/{_ENDPOINT}"
        self._timeout = timeout
        self._headers = {**_HEADERS, **(headers or {})}
        self._idle: deque[HTTPConnection] = deque()

    def connect(self) -> HTTPConnection:
        return (HTTPSConnection if self._secure else HTTPConnection)(
            self._host, timeout=self._timeout
        )

    def __call__(self, request: Request) -> Reply | None:
        try:
            connection = self._idle.pop()
        except IndexError:
            connection = self.connect()
        try:
            connection.request(
                "POST", self._path, request.body.encode("utf-8"), self._headers
            )
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException):
            connection.close()
            return None
        self._idle.append(connection)
        return Reply(
            response.getheader("Content-Type"),
            body,
            datetime.now(UTC).replace(tzinfo=None),
        )


def http_service(
    url: str,
    timeout: float = 30,
    headers: Mapping[str, str] | None = None,
    connections: int = 1,
) -> Service:
    """Create a live ``Service`` for ``url``. Timeouts and connection errors count as transport failures."""
    return Service(HttpSender(url, timeout, headers), connections=connections)
