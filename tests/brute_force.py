"""Plain-Python reference implementation of the crawl and mirror, used as a test oracle."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections import defaultdict
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from statistics import fmean
from types import SimpleNamespace
from urllib.parse import unquote

from tests.support import load_rows

URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?]*)?([^?]*)(\?.*)?", re.DOTALL
)


def extract_hrefs(body: bytes) -> list[str | None]:
    tags, parser = [], HTMLParser()
    parser.handle_starttag = lambda name, attributes: tags.append((name, attributes))
    parser.feed(body.decode(errors="ignore"))
    return [
        value
        for name, attrs in tags
        if name == "a"
        for key, value in attrs
        if key == "href"
    ]


def resolve_url(base: str, href: str) -> str:
    """Resolve ``href`` against ``base`` following RFC 3986, section 5.2."""
    base_scheme, base_host, base_path, _ = URL_PARTS.fullmatch(base).groups("")
    scheme, host, path, query = URL_PARTS.fullmatch(href).groups("")
    if not scheme and not host:
        host = base_host
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            ) + path
    output = ""
    while path:
        if match := re.match(r"\.\.?(/|$)", path):
            path = path[match.end() :]
        elif match := re.match(r"/(\.\.?)(/|$)", path):
            path = "/" + path[match.end() :]
            if match.group(1) == "..":
                output = output[: max(output.rfind("/"), 0)]
        else:
            segment = re.match("/?[^/]*", path).group()
            output = output + segment
            path = path[len(segment) :]
    return (scheme or base_scheme) + host + output + query


def classify_link(
    page_url: str, href: str | None
) -> tuple[str, str | None, str | None]:
    target = (href or "").partition("#")[0]
    if re.fullmatch(r"|\.\./?|\?.*", target, re.DOTALL):
        return "navigation", None, None
    url = resolve_url(page_url, target)
    if len(url) <= len(page_url) or not url.startswith(page_url):
        return "outside", url, None
    name = unquote(re.findall("[^/]+", url)[-1])
    return "directory" if target[-1] == "/" else "file", url, name


def folder(path: str) -> str:
    return path if path.endswith("/") else path + "/"


def md5(content: bytes | None) -> str | None:
    return None if content is None else hashlib.md5(content).hexdigest()


def size(content: bytes | None) -> int | None:
    return None if content is None else len(content)


class ReferenceQueries:
    """In-memory queries. Each public method returns the expected rows of the same-named query."""

    def __init__(self, tables: str):
        self.roots = load_rows(tables, "mirror_roots")
        self.pages = {page.url: page for page in load_rows(tables, "listing_pages")}
        self.state = load_rows(tables, "sync_state")
        self.objects = {
            obj.object_key: obj for obj in load_rows(tables, "stored_objects")
        }
        self.replies = {
            (r.url, r.method, r.attempt): r for r in load_rows(tables, "file_replies")
        }
        self.answers = {(r.url, r.attempt): r for r in load_rows(tables, "api_replies")}
        self.links = {
            url: [
                (href, *classify_link(url, href))
                for href in extract_hrefs(page.body or b"")
            ]
            for url, page in self.pages.items()
            if page.status in range(200, 300)
        }
        for root in self.roots:
            root.known = {
                row.url: row for row in self.state if row.root_id == root.root_id
            }
            self._walk(root)
        self.running = [root for root in self.roots if root.verdict == "ok"]

    def _walk(self, root: SimpleNamespace) -> None:
        root.reached, paths_by_url = {}, defaultdict(list)
        queue = [(folder(root.base_url), 0, "")]
        for page, depth, path in queue:
            root.reached.setdefault(page, depth)
            for kind, url, name in {link[1:] for link in self.links.get(page, [])}:
                if kind == "directory":
                    queue.append((url, depth + 1, f"{path}{name}/"))
                elif kind == "file":
                    paths_by_url[url].append((depth, path + name))
        root.is_complete = root.reached.keys() <= self.links.keys()
        root.files = {url: min(paths) for url, paths in paths_by_url.items()}
        prefix = root.target_prefix and folder(root.target_prefix)
        root.keys = {
            url: (prefix + path).replace("\\", "/")
            for url, (_, path) in root.files.items()
        }
        violations = {
            "no_prefix": not prefix,
            "unreadable": not root.is_complete,
            "empty": not root.files,
            "unsafe_path": any(".." in key.split("/") for key in root.keys.values()),
            "key_clash": len(set(root.keys.values())) < len(root.keys),
        }
        root.verdict = next(
            (name for name, violated in violations.items() if violated), "ok"
        )

    def _reply(self, url: str, method: str) -> SimpleNamespace | None:
        responses = (self.replies.get((url, method, attempt)) for attempt in (1, 2, 3))
        return next(
            (resp for resp in responses if resp and resp.status in range(200, 300)),
            None,
        )

    def _label(
        self, root: SimpleNamespace, url: str
    ) -> tuple[str, str | None, str | None]:
        head = self._reply(url, "HEAD")
        state_row = root.known.get(url)
        old = state_row and state_row.last_modified
        new = head and (head.last_modified or "")
        if not head or not state_row:
            return "new" if head else "probe_failed", old, new
        return "unchanged" if old == new else "changed", old, new

    def _orphans(self, root: SimpleNamespace) -> list[SimpleNamespace]:
        return [row for url, row in root.known.items() if url not in root.keys]

    def _leftovers(self, root: SimpleNamespace) -> list[SimpleNamespace]:
        prefix = folder(root.target_prefix)
        listed = set(root.keys.values())
        return [
            self.objects[key]
            for key in self.objects.keys() - listed
            if key.startswith(prefix)
        ]

    def _cycle(self, root: SimpleNamespace):
        """Yield ``(url, key, outcome, change token, written body)`` per file for one sync cycle."""
        for url, key in root.keys.items():
            change_type, old, new = self._label(root, url)
            download = self._reply(url, "GET")
            if change_type in ("new", "changed") and download:
                yield url, key, "copied", new, download.body or b""
            else:
                yield url, key, (
                    "skipped" if change_type == "unchanged" else "failed"
                ), old, None
        for row in self._orphans(root):
            stored = self.objects.get(row.target_key)
            if stored and stored.locked and row.target_key not in root.keys.values():
                yield row.url, row.target_key, "failed", row.last_modified, None
            else:
                yield row.url, row.target_key, "deleted", None, None

    def _call(self, url: str) -> tuple[str, int, int | None, bytes | None]:
        for attempt in (1, 2, 3, 4):
            response = self.answers.get((url, attempt))
            status = response and response.status
            if status not in (None, 429, 500, 502, 503, 504):
                break
        else:
            return "exhausted", 4, status, None
        if status != 200:
            return "rejected", attempt, status, None
        if (response.content_encoding or "").lower() != "gzip":
            return "landed", attempt, status, response.body or b""
        try:
            return (
                "landed",
                attempt,
                status,
                gzip.decompress(response.body or b"not gzip"),
            )
        except (OSError, EOFError, zlib.error):
            return "undecodable", attempt, status, None

    def _numbered_links(self):
        for page, links in self.links.items():
            for position, link in enumerate(links, start=1):
                yield page, position, *link

    def decode_text(self):
        for url, page in self.pages.items():
            yield url, None if page.body is None else page.body.decode(errors="ignore")

    def extract_links(self):
        return [link[:3] for link in self._numbered_links()]

    def resolve_links(self):
        return [link[:2] + link[3:] for link in self._numbered_links()]

    def drop_navigation_links(self):
        return [link[:3] for link in self._numbered_links() if link[3] != "navigation"]

    def describe_entries(self):
        for page, position, href, kind, url, name in self._numbered_links():
            if kind in ("file", "directory"):
                yield page, position, href, url, name, kind == "directory"

    def keep_descendant_links(self):
        return [entry[:4] for entry in self.describe_entries()]

    def target_key(self):
        listed = {file[:2]: file[-1] for file in self.walk_directory()}
        for row in self.state:
            yield row.root_id, row.url, row.target_key, listed.get(
                (row.root_id, row.url)
            )

    def walk_directory(self):
        for root in self.roots:
            for url, (depth, path) in root.files.items() if root.is_complete else ():
                yield root.root_id, url, path, depth, root.keys[url]

    def check_mirror_roots(self):
        for root in self.roots:
            has_file_count = root.verdict not in ("no_prefix", "unreadable")
            yield root.root_id, root.verdict, (
                len(root.files) if has_file_count else None
            )

    def crawl_coverage(self):
        for root in self.roots:
            page_urls = {
                url for url in self.pages if url.startswith(folder(root.base_url))
            }
            for url in page_urls | root.reached.keys():
                state = "read" if url in self.links else "unreadable"
                status = self.pages[url].status if url in self.pages else None
                depth = root.reached.get(url)
                yield root.root_id, url, (
                    "unlinked" if depth is None else state
                ), depth, status

    def detect_changes(self):
        for root in self.running:
            for url, key in root.keys.items():
                yield root.root_id, url, key, *self._label(root, url)

    def find_orphans(self):
        for root in self.running:
            for row in self._orphans(root):
                stored = self.objects.get(row.target_key)
                metadata = (
                    (len(stored.content), stored.locked) if stored else (None, None)
                )
                in_use = row.target_key in root.keys.values()
                yield row.url, root.root_id, row.target_key, in_use, *metadata

    def plan_initial_purge(self):
        for root in self.running:
            for obj in () if root.known else self._leftovers(root):
                yield root.root_id, obj.object_key, len(obj.content), obj.locked

    def detect_moved_files(self):
        for root in self.running:
            stored_orphans = [
                row for row in self._orphans(root) if row.target_key in self.objects
            ]
            for url, key in root.keys.items():
                response = self._reply(url, "GET")
                is_new = self._label(root, url)[0] == "new"
                if is_new and response and response.status == 200 and response.body:
                    matches = [
                        (row.url, row.target_key)
                        for row in stored_orphans
                        if self.objects[row.target_key].content == response.body
                    ]
                    if matches:
                        yield root.root_id, url, key, *min(matches), len(matches)

    def sync_mirror(self):
        for root in self.running:
            for *row, body in self._cycle(root):
                yield root.root_id, *row, md5(body)

    def sync_mirror_first_run(self):
        for root in self.running:
            for url, key in root.keys.items():
                resp = self._reply(url, "HEAD") and self._reply(url, "GET")
                body = resp and (resp.body or b"")
                yield root.root_id, key, url, "copied" if resp else "failed", size(
                    body
                ), md5(body)
            for obj in self._leftovers(root):
                outcome = "locked" if obj.locked else "purged"
                yield root.root_id, obj.object_key, None, outcome, None, None

    def sync_mirror_restart(self):
        state = {
            (row.root_id, row.url): (row.target_key, row.last_modified)
            for row in self.state
        }
        for root_id, url, key, outcome, token, _ in self.sync_mirror():
            if outcome == "copied":
                state[root_id, url] = (key, token)
            elif outcome == "deleted":
                del state[root_id, url]
        return [(*file_id, *file_state) for file_id, file_state in state.items()]

    def log_entries(self):
        """Yield the log rows of two consecutive sync cycles, with columns up to ``size_bytes``."""
        for root in self.running:
            for url, key, outcome, _, body in self._cycle(root):
                token = self._label(root, url)[2] if url in root.keys else None
                if outcome == "skipped" and key in self.objects:
                    body = self.objects[key].content
                yield 1, root.root_id, url, key, outcome, token, size(body)
                if outcome != "deleted":
                    rerun_outcome = "failed" if outcome == "failed" else "skipped"
                    yield 2, root.root_id, url, key, rerun_outcome, token, size(body)

    def copies(self):
        """Yield a cycle's copied rows, dropping the outcome and adding the successful attempt."""
        for root_id, url, key, outcome, *state in self.sync_mirror():
            if outcome == "copied":
                yield root_id, url, key, *state, self._reply(url, "GET").attempt

    def land_api_documents(self):
        for root in self.roots:
            *call_result, body = self._call(root.api_url)
            yield root.root_id, root.landing_key, *call_result, size(body), md5(body)

    def daily_run(self):
        for root in self.roots:
            results = list(self._cycle(root))
            document = self._call(root.api_url)[-1]
            if root.verdict != "ok" or any(result[2] == "failed" for result in results):
                yield root.root_id, "mirror", None, None, None, None
            elif document is None:
                yield root.root_id, "landing", None, None, None, None
            elif metrics := _compute_report_metrics(
                self._series_after(root, results), document
            ):
                yield root.root_id, None, *metrics
            else:
                yield root.root_id, "reports", None, None, None, None

    def _series_after(self, root: SimpleNamespace, results: list[tuple]) -> bytes:
        series_results = [result for result in results if result[1] == root.series_key]
        obj = self.objects.get(root.series_key)
        for *_, outcome, _, body in series_results:
            if outcome == "copied":
                return body
        needs_delete = series_results or (
            not root.known and obj in self._leftovers(root)
        )
        is_listed = root.series_key in root.keys.values()
        return (
            obj.content
            if obj and (is_listed or obj.locked or not needs_delete)
            else b""
        )


@cache
def world(tables: str) -> ReferenceQueries:
    return ReferenceQueries(tables)


def _year(cell) -> int | None:
    text = str(cell).strip()
    return int(text) if re.fullmatch("[0-9]{4}", text) else None


def _parse_decimal(cell: str) -> Decimal | None:
    text = cell.strip()
    return (
        Decimal(text) if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,3})?", text) else None
    )


def _compute_report_metrics(series_file: bytes, document: bytes) -> tuple | None:
    try:
        header, *lines = series_file.decode("utf-8-sig").split("\n")
        data = json.loads(document.decode())["data"]
    except (ValueError, KeyError, TypeError):
        return None
    columns = [cell.strip().lower().replace(" ", "_") for cell in header.split("\t")]
    if len(set(columns)) < len(columns) or {
        "series_id",
        "year",
        "period",
        "value",
    } - set(columns):
        return None
    if not isinstance(data, list) or not all(
        isinstance(record, dict) for record in data
    ):
        return None

    years = [_year(record.get("Year")) for record in data]
    populations = [record.get("Population") for record in data]
    populations = [
        _parse_decimal(pop) if isinstance(pop, str) else pop for pop in populations
    ]
    in_range = [
        int(population)
        for year, population in zip(years, populations)
        if population is not None and year in range(2013, 2019)
    ]
    series_ids = set()
    totals = defaultdict(Decimal)
    joined_count = 0
    for line in lines:
        if line.strip() and line.count("\t") < len(columns):
            row = defaultdict(str, zip(columns, map(str.strip, line.split("\t"))))
            year, value = _year(row["year"]), _parse_decimal(row["value"])
            series_ids.add(row["series_id"])
            if value is not None:
                totals[row["series_id"], year] += value
            if (row["series_id"], row["period"]) == (
                "PRS30006032",
                "Q01",
            ) and year is not None:
                joined_count += years.count(year)
    max_total = float(max(totals.values())) if totals else None
    return (
        len(series_ids),
        max_total,
        fmean(in_range) if in_range else None,
        joined_count,
    )
