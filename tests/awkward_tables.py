"""Small synthetic tables covering edge cases: ties, nulls, duplicates and unusual strings.

Values are sampled from short lists with a fixed seed so that edge cases occur in combination.
"""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime, timedelta

NATIONAL = "data/population/national.json"
HEADER = "series_id\tyear\tperiod\tvalue\n"
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
MONTHS = [f"M{month:02}" for month in range(1, 13)]

# Daylight saving time starts on this date in much of North America (02:00 jumps to 03:00).
START = datetime(2024, 3, 10, 1, 50)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "observations": observations(rng),
        "series_files": series_files(rng),
        "population_docs": population_docs(rng),
        "sync_log": sync_log(rng),
        "store_events": store_events(rng),
        **generate_mirror_tables(rng),
    }


def _timestamp_at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def _random_series_cells(rng: random.Random) -> list[str]:
    ids = [
        "PRS30006032  ",
        "\u00a0PRS30006032\u3000",
        "prs30006032",
        "A",
        "É😀x y",
        " ",
    ]
    years = [
        "2012",
        "2013",
        " 2014 ",
        "2015\u2003",
        "2018",
        "2022",
        "2023",
        "98",
        "",
        "２０１３",
    ]
    periods = [*QUARTERS, " Q01", "Q05", "q01", "M01", "M12", "M13", "A01", "S01", ""]
    values = [
        "1",
        " 1.0",
        "-2.5",
        "0",
        "0.001",
        "7",
        "-",
        "NaN",
        "1,204.5",
        "1.2345",
        "1e3",
        " ",
    ]
    footnotes = ["", " R ", 'say "so", twice', "\\N", "#é"]
    return [rng.choice(choices) for choices in (ids, years, periods, values, footnotes)]


def observations(rng: random.Random) -> list[tuple]:
    releases = [
        (3, _timestamp_at_minute(0)),
        (1, _timestamp_at_minute(20)),
        (2, _timestamp_at_minute(20)),
        (2, _timestamp_at_minute(80)),
    ]
    rows = []
    for _ in range(1500):
        cells = [
            None if rng.random() < 0.04 else cell for cell in _random_series_cells(rng)
        ]
        rows.append((*cells, *rng.choice(releases)))

    def add_year(series_id: str, year: int, periods: list[str], values: list) -> None:
        for period, value in zip(periods, values):
            rows.append(
                (series_id, f"{year:04}", period, str(value), None, *releases[0])
            )

    for year, average in [
        (2012, "1.251"),
        (2013, "1.252"),
        (2014, "1.249"),
        (2015, "1.248"),
    ]:
        add_year("TIE", year, [*QUARTERS, "Q05"], [1, 1, 1, 2, average])
    add_year("MON", 2013, [*MONTHS, "M13"], [*range(1, 12), 1200, 6])
    add_year("MON", 2016, MONTHS[3:], range(9))
    add_year("MIX", 2013, [*QUARTERS, *MONTHS, "A01"], [1] * 17)
    add_year("BIG", 2013, QUARTERS, ["999999999999.999"] * 4)
    add_year("BIG", 2014, QUARTERS, ["999999999999.999"] * 3 + ["1000000000000"])
    add_year("NIL", 2014, QUARTERS, ["-"] * 4)
    add_year("FAR", 0, ["A01"], [-1])
    add_year("FAR", 9999, ["A01"], [-1])
    for year in range(14):
        add_year("FLAT", 2010 + year, QUARTERS, ["0.007"] * 4)
        add_year(f"TOP{year}", 2013, ["A01"], [year // 3])
    return rows + rng.sample(rows, 60)


def series_files(rng: random.Random) -> list[tuple]:
    def make_body(column_order: list[int], line_ending: str) -> str:
        lines = []
        for _ in range(60):
            cells = _random_series_cells(rng)
            cells = [cells[index] for index in column_order]
            malformed_rows = [cells[:-1], cells[:2], [*cells, ""], [" ", "\u3000"] * 4]
            lines.append("\t".join(rng.choice([cells] * 6 + malformed_rows)))
        return line_ending.join(lines) + rng.choice(["", line_ending, line_ending * 2])

    contents = [
        "series_id  \tyear\tperiod\t  value\tfootnote_codes\n"
        + make_body([0, 1, 2, 3, 4], "\n"),
        "\ufeff Series ID \tYEAR\tPeriod\u00a0\tValue\r\n"
        + make_body([0, 1, 2, 3], "\r\n"),
        "value\tFootnote Codes\tperiod\tyear\tseries_id\tÄ  b.c\n"
        + make_body([3, 4, 2, 1, 0, 1], "\n"),
        "series_id\tyear\tperiod\tvalue\t\n" + make_body([0, 1, 2, 3, 3], "\r\n"),
        HEADER + make_body([0, 1, 2, 3], "\n"),
        HEADER + 'NEW\t2024\tQ01\t5\n"NEW\t2024\tQ01\t-6\nN\rW\t2024\tQ02\t7',
        "series_id\tYear\tperiod\tvalue\t year\n" + make_body([0, 1, 2, 3, 1], "\n"),
        "series  id\tyear\tperiod\tvalue\n" + make_body([0, 1, 2, 3], "\n"),
        HEADER.strip(),
        "\n" + HEADER,
        "<html>Back soon</html>",
        "",
    ]
    keys = ["a", "b", "c.gz", "_d", "a", "e", "f", "_d", "g", "h", "i", "j"]
    return [
        (
            index - 2,
            f"data/releases/{key}",
            _timestamp_at_minute(rng.choice([0, 20, 20.001])),
            content,
        )
        for index, (key, content) in enumerate(zip(keys, contents))
    ]


def population_docs(rng: random.Random) -> list[tuple]:
    def make_record() -> dict:
        fields = {
            "Nation ID": rng.choice(["N0", " N0\u00a0", "N0", "n0", "", None, 5]),
            "Nation": rng.choice(
                ["Ünion, The", " x ", "", None, True, 'two\r\n"lines"']
            ),
            "Year": rng.choice(
                [2012, "2013", " 2014 ", 2015, 2018, "2022", 13, "latest", None, [2013]]
            ),
            "Population": rng.choice(
                [
                    1000,
                    1010.9,
                    " 1030.5 ",
                    3_000_000_000,
                    2.5e3,
                    0,
                    -7.9,
                    "n/a",
                    "1e3",
                    None,
                    True,
                ]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.03}

    def make_document(num_records: int) -> str:
        data = [make_record() for _ in range(num_records)]
        return json.dumps(
            {"seal": {"x": 1}, "data": data}, indent=rng.choice([None, 2])
        )

    valid = make_document(6)
    invalid = [
        valid[:-1],
        valid[: len(valid) // 2],
        valid + " x",
        valid + valid,
        f"[{valid}]",
    ]
    invalid += [f"{valid},{{}}", "", " ", "null", "{}", "{'data': []}"]
    invalid += ['{"data": null}', '{"data": {}}', '{"Data": []}']
    invalid += [
        '{"data": [1]}',
        '{"data": [{}, null]}',
        '{"data": [[]]}',
        '{"data": "[]"}',
    ]
    bodies = (
        invalid
        + [' {"data": []}\n', '{"data": [{}]}']
        + [make_document(25) for _ in range(40)]
    )
    rng.shuffle(bodies)
    keys = [NATIONAL] * 6 + [f"data/population/{area}.json" for area in "abcdefghijkl"]
    rows = [
        (
            index,
            rng.choice(keys),
            _timestamp_at_minute(rng.choice([0, 0.5, 20, 80])),
            body,
        )
        for index, body in enumerate(bodies)
    ]
    return [*rows, (-1, NATIONAL, _timestamp_at_minute(90), make_document(40))]


def _random_timestamp(rng: random.Random) -> datetime:
    minutes = rng.choice([0, 3, 6, 12, 18, 30, 36, 42, 60, 66, 75, 24 * 60])
    return _timestamp_at_minute(minutes) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )


def sync_log(rng: random.Random) -> list[tuple]:
    urls = ["https://a.example/hot"] * 5 + ["no-host", "https://A.example/x"]
    urls += [f"https://b.example/{index}" for index in range(8)]
    tokens = [f"Fri, 0{day} Mar 2024 08:30:0{day} GMT" for day in range(1, 5)]
    tokens += [
        "Mon, 29 Feb 2028 23:59:59 GMT",
        "Fri, 30 Feb 2024 08:30:00 GMT",
        "v1",
        "",
        None,
    ]
    tokens += ["Fri, 01 Mar 2024 08:30:60 GMT", "Fri, 01 MAR 2024 08:30:00 GMT"]
    rows = [
        (
            entry_id,
            rng.randrange(9),
            rng.randrange(9),
            rng.choice(urls),
            f"data/population/{rng.randrange(16)}",
            rng.choice(
                ["copied"] * 3 + ["failed"] * 3 + ["skipped", "deleted", "Copied"]
            ),
            rng.choice(tokens),
            rng.choice([0, 10, 2**40, None]),
            rng.choice([None, "timeout", "HTTP 503"]),
            _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 0, 3])),
        )
        for entry_id in range(600)
    ]
    return rows + rng.sample(rows, 80)


def store_events(rng: random.Random) -> list[tuple]:
    keys = [f"data/population/{index}" for index in [0] * 6 + list(range(14))]
    keys += ["data/population_old/x", "Data/Population/x", " data/population/x", None]
    names = ["ObjectCreated:Put"] * 3 + [
        "ObjectCreated:Copy",
        "ObjectRemoved:Delete",
        "TestEvent",
    ]
    rows = [
        (
            rng.choice(["m1", "m2", "m3", None]),
            rng.choice([*names, "objectcreated:Put"]),
            rng.choice(keys),
            rng.choice([0, 5, 9, None]),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for _ in range(400)
    ]
    return rows + rng.sample(rows, 60)


def generate_mirror_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate tables covering every root status, overlapping prefixes and filesystem-unsafe keys."""
    host = "https://h.example/"
    api = "https://api.example/"
    ignored_links = ["../", "#", "?C=N", "/plain/", "//o.example/z"]
    invalid_filenames = [
        "%2E",
        "a%2F%2Fb",
        "tail%2F",
        "n%00l",
        "back%5Cslash",
        "é" * 200,
    ]
    listings = {
        "plain/": [
            "s.tsv",
            "a+b%20c",
            "100%",
            "p&amp;q",
            "x/y.txt",
            "sub/",
            "s.tsv#again",
            *ignored_links,
        ],
        "plain/sub/": ["f", "_hidden", ".dot", "../../plain/sub/g", *ignored_links],
        "plain/unlinked/": ["lost"],
        "routes/": ["a/", "a/a%2Fd/", "a/b/c/", "a/b/deep.txt"],
        "routes/a/": ["b/", "a%2Fd/d/"],
        "routes/a/b/": ["c/", "deep.txt"],
        "routes/a/b/c/": ["end"],
        "routes/a/a%2Fd/": ["d/"],
        "routes/a/a%2Fd/d/": ["a", "z"],
        "odd/": ["x", "x/", *invalid_filenames, "q?i=1"],
        "odd/x/": ["inner", "r%E9sum%C3%A9", "c:d", "./c:d"],
        "broken/": ["f", "gone/", "denied/"],
        "empty/": ["..", "?sort"],
        "unsafe/": ["..%2Fescape", "fine"],
        "clash/": ["a", "%61"],
    }
    roots = [
        ("plain", "m/plain"),
        ("plain/sub/", "m/plain/sub/"),
        ("routes/", "m/routes/"),
        ("odd/", "m/odd"),
        ("broken/", "m/broken"),
        ("empty/", "m/empty"),
        ("unsafe/", "m/unsafe"),
        ("clash/", "m/clash"),
        ("missing/", "m/missing"),
        ("routes/", ""),
        ("routes/a/", "m/./twice//"),
    ]
    files = {
        f"{page}{href}": f"m/{page}{href}"
        for page in (
            "plain/",
            "plain/sub/",
            "odd/",
            "odd/x/",
            "routes/a/a%2Fd/d/",
            "broken/",
        )
        for href in [*listings[page], "p&q", "g", "old1", "old2", "old3"]
        if href[0] not in "./?#" and href[-1] != "/"
    }
    root_ids = {"plain/": 0, "odd/": 3, "broken/": 4, "routes/": 99}
    tokens = ["v1", "v1", "v2", "", None]
    bodies = [b"same", b"same", b"other", b""]
    sync_state = [
        (host + path, root_ids[path[: path.index("/") + 1]], key, rng.choice(tokens))
        for path, key in files.items()
        if rng.random() < 0.6
    ]
    sync_state.append((host + "plain/renamed", 0, "m/plain/s.tsv", "v1"))
    statuses = [200] * 5 + [204, 206, 404, 503, None]
    file_responses = [
        (host + path, method, attempt, rng.choice(statuses), rng.choice(tokens))
        + (rng.choice([*bodies, None]), rng.choice([5, 15_000, 30_000, None]), None)
        for path in files
        for method in ("HEAD", "GET", "head")
        for attempt in range(5)
        if rng.random() < 0.8
    ]
    sync_state.append((host + "plain/vanished", 0, "m/plain/vanished", "v1"))
    file_responses.append(
        (host + "plain/vanished", "GET", 2, 200, "v1", b"still served", 5, None)
    )
    keys = [*files.values(), "m/plain2/x", "m/plain", "m/routes/_x", "m/routes/a/../b"]
    keys += [
        "loose",
        "/",
        "",
        "m/./twice//left",
        "m/routes/end",
        "m/routes/c/end/below",
    ]
    objects = {key: rng.choice(bodies) for key in keys if rng.random() < 0.85}

    # These roots mirror successfully so that failures in each downstream stage are exercised.
    series_body = (HEADER + "PRS30006032\t2013\tQ01\t2.5\n\t2013\tQ01\t-1\n").encode()
    api_body = b'{"data": [{"Year": 2013, "Population": 10}, {"Year": "2013", "Population": 15}]}'
    pipeline_cases = [
        (
            series_body,
            [
                (503, None, None),
                (None, None, None),
                (200, "GZip", gzip.compress(api_body)),
            ],
        ),
        (HEADER.encode(), [(200, "identity", b'{"data": []}')]),
        (series_body + b"\xff", [(200, None, api_body)]),
        (b"<html>", [(200, "br", api_body)]),
        (b"", [(200, None, api_body)]),
        (series_body, [(200, None, api_body.replace(b"Year", b"Y\xffar"))]),
        (series_body, [(200, None, None)]),
        (series_body, [(200, "gzip", gzip.compress(api_body)[:-3])]),
        (series_body, [(200, "gzip", None)]),
        (
            series_body,
            [(429, None, None), (206, None, api_body), (200, None, api_body)],
        ),
        (series_body, [(500, None, None)] * 4 + [(200, None, api_body)]),
        (series_body, []),
    ]
    api_responses = []
    for index, (content, responses) in enumerate(pipeline_cases):
        url = f"{host}chain{index}/s.tsv"
        listings[f"chain{index}/"] = ["s.tsv"]
        file_responses += [
            (url, method, 1, 200, "v1", content, 9, None) for method in ("HEAD", "GET")
        ]
        api_responses += [
            (f"{api}{len(roots)}", attempt, *response, 9, None)
            for attempt, response in enumerate(responses, start=1)
        ]
        roots.append((f"chain{index}", f"m/chain{index}"))

    def render_listing(hrefs: list[str]) -> bytes:
        return "".join(f'<a href="{href}">x</a>' for href in hrefs).encode()

    pages = [
        (host + path, 200, render_listing(hrefs)) for path, hrefs in listings.items()
    ]
    pages += [
        (host + "broken/denied/", 403, render_listing(["f"])),
        (host + "plain/silent/", None, None),
    ]
    return {
        "mirror_roots": [
            (
                root_id,
                host + base,
                prefix,
                f"{prefix}/s.tsv",
                f"{api}{root_id}",
                f"p/{root_id}",
            )
            for root_id, (base, prefix) in enumerate(roots)
        ],
        "listing_pages": pages,
        "file_replies": file_responses,
        "api_replies": api_responses,
        "sync_state": sync_state,
        "stored_objects": [
            (key, _random_timestamp(rng), rng.random() < 0.3, content)
            for key, content in objects.items()
        ],
    }
