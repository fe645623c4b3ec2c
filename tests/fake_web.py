"""Fake urllib handlers that serve canned HTTP responses, so tests never open a connection."""

from __future__ import annotations

import email.message
import io
import sys
import time
import urllib.error
import urllib.request
import urllib.response

from pyspark import TaskContext, cloudpickle

from statmirror.sources.http_client import Clock


class FakeWeb(urllib.request.BaseHandler):
    """Serve each URL's responses in order, then repeat the last. Unknown URLs return 404.

    A response is ``(status, body, headers)``, or ``None`` to simulate a timeout.
    """

    handler_order = 0

    def __init__(self, replies: dict[str, list]):
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        self.replies = replies
        self.requests: list[urllib.request.Request] = []

    def default_open(self, request: urllib.request.Request):
        self.requests.append(request)
        queue = self.replies.get(request.full_url, [(404, b"", {})])
        reply = queue.pop(0) if len(queue) > 1 else queue[0]
        if reply is None:
            raise urllib.error.URLError("timed out")
        status, body, header_fields = reply
        headers = email.message.Message()
        for name, value in header_fields.items():
            headers[name] = value
        response = urllib.response.addinfourl(
            io.BytesIO(body), headers, request.full_url, status
        )
        response.msg = "made up"
        return response


class TaskKillingWeb(FakeWeb):
    """Simulate executor loss by failing each task's first attempt on its third request."""

    def default_open(self, request: urllib.request.Request):
        if TaskContext.get().attemptNumber() == 0 and len(self.requests) == 2:
            raise RuntimeError("The executor is gone.")
        return super().default_open(request)


class FastClock(Clock):
    """A clock that runs at 1000x wall-clock speed and is consistent across processes."""

    def now(self) -> float:
        return time.time() * 1000

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds / 1000)


class RateLimitedHost(FakeWeb):
    """Return 429 on the first attempt at a ``busy`` URL and assert no retry before ``opens_at``."""

    def __init__(self, clock: Clock, opens_at: float):
        super().__init__({})
        self.clock, self.opens_at = clock, opens_at

    def default_open(self, request: urllib.request.Request):
        wait_seconds = self.opens_at - self.clock.now()
        assert (
            request.attempt == 1 or wait_seconds <= 0
        ), "The client came back too early."
        throttled_response = (
            429,
            b"",
            {"Retry-After": str(max(int(wait_seconds) + 1, 300))},
        )
        is_throttled = request.attempt == 1 and request.full_url.endswith("busy")
        self.replies[request.full_url] = [
            throttled_response if is_throttled else ok("x")
        ]
        return super().default_open(request)


def ok(body: bytes | str, **headers: str) -> tuple:
    content = body.encode() if isinstance(body, str) else body
    return (
        200,
        content,
        {name.replace("_", "-"): value for name, value in headers.items()},
    )


def index(*hrefs: str) -> list:
    return [ok("".join(f'<a href="{href}">' for href in hrefs))]
