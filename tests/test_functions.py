"""Test column functions against Python equivalents on generated edge-case strings."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statmirror.functions import keys, numbers, text, times, urls
from statmirror.operators.links import extract_links
from statmirror.session import changed_settings
from tests import brute_force
from tests.support import evaluate


def generate_random_strings(
    tokens: list, count: int = 1500, max_tokens: int = 7
) -> list:
    rng = random.Random(1)
    empty = tokens[0][:0]
    return [
        empty.join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def extract_page_links(spark, pages: list[str]) -> list[list[str | None]]:
    rows = [(str(i), 200, page.encode()) for i, page in enumerate(pages)]
    links_df = extract_links(
        spark.createDataFrame(rows, "url string, status int, body binary")
    )
    hrefs_by_page = [[] for _ in pages]
    for link in links_df.orderBy("position").collect():
        hrefs_by_page[int(link.page_url)].append(link.href)
    return hrefs_by_page


def test_trim_space_matches_python_strip(spark):
    non_whitespace = ["a", "é", "~", "~~", "!", "\x00", "\u200b", "😀"]
    values = generate_random_strings([*text.WHITE_SPACE, " ", " ", *non_whitespace])
    assert evaluate(spark, text.trim_space, [*values, None]) == [
        *map(str.strip, values),
        None,
    ]
    assert evaluate(spark, text.has_text, values) == [
        bool(value.strip()) for value in values
    ]


def test_decode_text_drops_only_invalid_bytes(spark):
    tokens = [
        b"a",
        b"\xff",
        b"\xc3",
        b"\xa9",
        b"\xef\xbf\xbd",
        b"\xef",
        b"\x01",
        b"0",
        b"1",
    ]
    bodies = generate_random_strings(
        [*tokens, b"\xed\xa0\x80", b"\xf0\x9f", b"\x98\x80"]
    )
    expected = [body.decode(errors="ignore") for body in bodies]
    assert evaluate(spark, text.decode_text, bodies, "binary") == expected


def test_percent_decode_matches_python_unquote(spark):
    tokens = [
        "%",
        "%2",
        "%20",
        "%25",
        "%2B",
        "+",
        "a",
        "é",
        "%C3",
        "%a9",
        "%E9",
        "%ED%A0",
        "%80",
    ]
    names = generate_random_strings([*tokens, "%F0%9F", "%00", "%-1"])
    assert evaluate(spark, urls.percent_decode, names) == [
        unquote(name) for name in names
    ]


@pytest.mark.parametrize(
    "base", ["https://h/a/b/", "https://h", "https://h/a/b?q=/", "a/b/"]
)
def test_url_resolution_follows_rfc_3986(spark, base):
    tokens = ["/", "/", ".", "..", "g", "G%2f", "?y", "http:", "//h", ";x", " "]
    hrefs = [
        href for href in generate_random_strings(tokens) if href[:1] not in ("", "?")
    ]
    resolved = evaluate(
        spark,
        lambda href: urls.remove_dot_segments(urls.merge_urls(F.lit(base), href)),
        hrefs,
    )
    assert resolved == [brute_force.resolve_url(base, href) for href in hrefs]


@pytest.mark.parametrize(
    ("href", "url"),
    [
        ("g:h", "g:h"),
        ("//g", "http://g"),
        ("../../../g", "http://a/g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("..g", "http://a/b/c/..g"),
    ],
)
def test_reference_resolver_matches_rfc_3986_examples(href, url):
    assert brute_force.resolve_url("http://a/b/c/d;p?q", href) == url


def test_extract_links_matches_html_parser(spark):
    markup = [
        '<a href="a">',
        "<A\nHREF = 'b>c'>",
        "<a href=d/>",
        "<a href>",
        '<a href="">',
    ]
    markup += [
        '<a title="href=x" data-href=y href="e" href=f>',
        "<abbr href=n>",
        "</a>",
        "it's",
    ]
    markup += [
        '<img alt="<a href=no>">',
        "<!-- <a href=no>\n-->",
        "<!DOCTYPE html>",
        "<a name=x>",
    ]
    markup += ["<script>'<a href=no>'</script>", "<STYLE x='>'><a href=no></style >"]
    markup += ['<a href="&amp;amp;&#46;&#x5F;&eacute;&lowbar;&x;">', "1 < 2"]
    markup += [
        '<a href="<!--">',
        "<a href=it's>",
        '<a class="x"href="g">',
        '<a href="two\nlines">',
    ]
    markup += [
        '<a href="&#0;&#128&#x1F600;&#xD800;&#99999999999999999999;&#x;&#;&amp &">'
    ]
    pages = generate_random_strings(markup, count=600)
    assert extract_page_links(spark, pages) == [
        brute_force.extract_hrefs(page.encode()) for page in pages
    ]


def test_entity_like_query_parameters_are_not_unescaped(spark):
    href = "get?a=1&copy=2&region=3"
    assert extract_page_links(spark, [f'<a href="{href}">']) == [[href]]


def test_links_after_unclosed_markup_are_ignored(spark):
    openings = ["<!--", "<script>", '<a title="', "<a href='x"]
    pages = [
        f"<a href=first>{opening}" + "<a href=no>" * 50_000 for opening in openings
    ]
    assert (
        extract_page_links(spark, [*pages, "<a " + "x=1 " * 100_000 + "href=first>"])
        == [["first"]] * 5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_published_number_formats(spark, ansi):
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        years = evaluate(
            spark,
            numbers.parse_year,
            [" 2013\n", "0098", "98", "+201", "２０１３", None],
        )
        values = ["\u00a0-1.25 ", "1.", ".5", "+1", "1e3", "NaN", "1" * 13, "0.0001"]
        assert years == [2013, 98, None, None, None, None]
        assert (
            evaluate(spark, numbers.parse_value, values)
            == [Decimal("-1.25")] + [None] * 7
        )
        with pytest.raises(PySparkException, match="Not a number: soon"):
            evaluate(spark, numbers.to_number, ["12.0", "soon"])


def test_numbers_are_truncated_and_formatted(spark):
    doubles = [1150.9, -7.9, 3e9, 0.125, 2.675, None]
    assert evaluate(spark, numbers.to_number, ["12.0", "1e3", None]) == [
        12.0,
        1000.0,
        None,
    ]
    integers = evaluate(spark, numbers.to_integer, doubles, "double")
    assert integers == [1150, -7, 3 * 10**9, 0, 2, None]
    assert evaluate(spark, numbers.format_thousands, doubles, "double") == [
        *["1,150.90", "-7.90", "3,000,000,000.00", "0.12", "2.67"],
        None,
    ]


def test_to_number_rejects_non_decimal_strings_and_preserves_integer_precision(spark):
    def parse_exact_integer(column):
        return numbers.to_integer(numbers.to_number(column, False, numbers.EXACT_TYPE))

    values = ["12d", "NaN", "Infinity", "0x10", " -1.5e1 ", "9007199254740993.9"]
    doubles = evaluate(
        spark, lambda column: numbers.to_number(column, strict=False), values
    )
    assert doubles[:5] == [None, None, None, None, -15.0]
    assert evaluate(spark, parse_exact_integer, values) == [
        None,
        None,
        None,
        None,
        -15,
        9007199254740993,
    ]


def test_timestamps_round_trip_through_epoch_micros(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 1, 1, 0, 0, 0, 5),
        datetime.max,
    ]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, times.epoch_micros, timestamps, "timestamp_ntz") == micros
    assert evaluate(spark, times.from_epoch_micros, micros, "bigint") == timestamps


def test_parses_only_valid_http_dates(spark):
    valid = "Mon, 10 Mar 2024 02:30:00 GMT"
    invalid = [
        valid + "\n",
        valid.lower(),
        valid.replace("10 Mar", "30 Feb"),
        valid.replace("02:", "24:"),
    ]
    parsed = evaluate(spark, times.parse_http_date, [valid, *invalid, "", None])
    assert parsed == [datetime(2024, 3, 10, 2, 30)] + [None] * 6


def test_builds_target_keys_and_detects_path_traversal(spark):
    actual = evaluate(
        spark, lambda prefix: keys.target_key(prefix, F.lit("x\\y")), ["a", "a/", ""]
    )
    assert actual == ["a/x/y", "a/x/y", "x/y"]
    assert evaluate(spark, keys.climbs_out, ["..", "a/../b", "a/..b"]) == [
        True,
        True,
        False,
    ]
