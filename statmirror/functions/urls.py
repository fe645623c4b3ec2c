"""RFC 3986 URL handling. Unlike ``parse_url``, it tolerates malformed real-world URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = f"(?s)^({_ORIGIN})([^?#]*+)(.*)"


def url_host(url: Column) -> Column:
    """Return the raw host (the third ``/``-separated segment), or ``''`` if there is none."""
    return F.split_part(url, F.lit("/"), F.lit(3))


def strip_fragment(href: Column) -> Column:
    """Remove the fragment from an href, including the ``#``."""
    return F.substring_index(href, "#", 1)


def merge_urls(base_url: Column, href: Column) -> Column:
    """Resolve an href that has a scheme, host or path against ``base_url``.

    Dot segments are preserved; pass the result to :func:`remove_dot_segments`.
    """
    scheme = F.regexp_extract(base_url, f"^{_SCHEME}", 0)
    origin = F.regexp_extract(base_url, f"^{_ORIGIN}", 0)
    base_dir = F.regexp_extract(base_url, f"^{_ORIGIN}(?:[^?#]*/)?", 0)
    has_empty_path = base_url.rlike(rf"^(?:{_SCHEME})?+//[^/?#]*+(?!/)")
    return (
        F.when(href.contains(":") & href.rlike(f"^{_SCHEME}"), href)
        .when(href.startswith("//"), F.concat(scheme, href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(has_empty_path, F.concat(origin, F.lit("/"), href))
        .otherwise(F.concat(base_dir, href))
    )


def remove_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in a URL's path, leaving everything else unchanged."""
    origin, path, suffix = (
        F.regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    path = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(
                segment == "/..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.regexp_extract_all(path, F.lit("/[^/]*|[^/]+"), 0)
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    # Match the dot first, so the lookbehind runs only at dots rather than at every character.
    has_dot_segments = url.rlike(r"\.(?<![^/:]\.)\.?(?![^/?#])")
    return F.when(
        has_dot_segments, F.concat(origin, F.array_join(resolved, ""), suffix)
    ).otherwise(url)


def last_segment(url: Column) -> Column:
    """Return the last non-empty ``/``-separated segment of a URL, including its query string."""
    return F.substring_index(F.rtrim(url, F.lit("/")), "/", -1)


def percent_decode(text: Column) -> Column:
    """Percent-decode once as UTF-8, keeping ``+`` and stray ``%``. Invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.replace(escaped, F.lit("+"), F.lit("%2B"))
    # Java treats an encoded surrogate as one invalid sequence, whereas Unicode counts each byte.
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.when(text.contains("%"), F.url_decode(escaped)).otherwise(text)
