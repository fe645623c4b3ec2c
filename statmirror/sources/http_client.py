"""One HTTP request with its retries, as a task makes it."""

from __future__ import annotations

import email.utils
import http.client
import math
import string
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from statmirror.operators.replies import ACCEPT, REJECT, RetryPolicy

# A task sits out a Retry-After of up to this long. A longer one would hold up its other requests.
MAX_BACKOFF_SECONDS = 30


class Clock:
    """The time that waits are measured in."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)

    def sleep_until(self, moment: float) -> None:
        while (left := moment - self.now()) > 0:
            self.sleep(left)


class RequestAttempt(urllib.request.Request):
    """A request that tells handlers which ``attempt`` it is, from 1."""

    def __init__(self, method: str, url: str, headers: Mapping[str, str], attempt: int):
        address = urllib.parse.quote(url, safe=string.punctuation)
        super().__init__(address, headers=dict(headers), method=method)
        self.attempt = attempt


class Response:
    """An accepted reply whose body is still to be read."""

    def __init__(self, response: http.client.HTTPResponse):
        self.headers = response.headers
        self._response = response
        self._bytes_due = _parse_int_header(self.headers, "Content-Length")

    def read(self, size: int | None = None) -> bytes:
        """Read on. A body that ends early is an error, so that half a file is never stored."""
        chunk = self._response.read(size)
        self._bytes_due -= len(chunk)
        if self._bytes_due > 0 and (size is None or (size and not chunk)):
            raise http.client.IncompleteRead(b"", self._bytes_due)
        return chunk


@dataclass(frozen=True)
class HttpClient:
    """The caller's ``headers``, the first wait between attempts, and any urllib ``handlers``.

    A request fails if its host asks for a longer wait than ``max_wait_seconds``.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    backoff_seconds: float = 1.0
    handlers: Sequence[urllib.request.BaseHandler] = ()
    max_wait_seconds: float = math.inf
    clock: Clock = field(default_factory=Clock)

    def request(
        self,
        method: str,
        url: str,
        rule: RetryPolicy,
        timeout: float,
        use: Callable[[Response], dict],
        attempt: int = 1,
        due: float = 0,
    ) -> dict:
        """Try until ``rule`` accepts or rejects a reply, waiting twice as long each time.

        Returns ``attempts`` and ``status``, and either what ``use`` made of the accepted reply or
        a ``result`` and an ``error``. An attempt that breaks inside ``use`` is retried too.

        No attempt is made before a Retry-After has passed. If that is long, a ``deferral`` is
        returned instead: the ``attempt`` and the time ``due`` with which to call again.
        """
        self.clock.sleep_until(due)
        while True:
            ending = {"attempts": attempt} | self._attempt(
                method, url, rule, timeout, use, attempt
            )
            asked = ending.pop("retry_after", 0)
            is_last = attempt >= rule.attempts or asked > self.max_wait_seconds
            if ending.get("result") != "exhausted" or is_last:
                return ending
            pause = max(asked, self.backoff_seconds * 2 ** (attempt - 1))
            attempt = attempt + 1
            if asked > MAX_BACKOFF_SECONDS:
                return {
                    "deferral": {"attempt": attempt, "due": self.clock.now() + pause}
                }
            self.clock.sleep(pause)

    def _attempt(
        self,
        method: str,
        url: str,
        rule: RetryPolicy,
        timeout: float,
        use: Callable[[Response], dict],
        number: int,
    ) -> dict:
        # URLs come from data, so they must not be able to reach the executor's own files.
        if not url.lower().startswith(("http://", "https://")):
            return {"result": "rejected", "error": "Not an HTTP URL"}
        try:
            with self._open(
                RequestAttempt(method, url, self.headers, number), timeout
            ) as response:
                status = response.status
                if rule.judge(status) == ACCEPT:
                    return {"status": status, **use(Response(response))}
        except (OSError, ValueError, http.client.HTTPException) as failure:
            return {"result": "exhausted", "error": repr(failure)}
        return {
            "status": status,
            "result": "rejected" if rule.judge(status) == REJECT else "exhausted",
            "error": f"HTTP {status}",
            "retry_after": self._retry_after(response.headers),
        }

    def _retry_after(self, headers: Mapping[str, str]) -> float:
        """The seconds to wait, which a host gives as a number or as a date."""
        date = email.utils.parsedate_tz(headers.get("Retry-After", ""))
        if date and date[0] <= 9999:
            return email.utils.mktime_tz(date) - self.clock.now()
        return _parse_int_header(headers, "Retry-After")

    def _open(self, request: RequestAttempt, timeout: float):
        try:
            return self._opener.open(request, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            return refusal

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        return urllib.request.build_opener(*self.handlers)


def _parse_int_header(headers: Mapping[str, str], name: str) -> int:
    text = headers.get(name, "")
    return int(text) if text.isdecimal() else 0
