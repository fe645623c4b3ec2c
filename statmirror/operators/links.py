"""Extract file and subdirectory links from directory index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions import html, urls
from statmirror.functions.reuse import prevent_filter_pushdown
from statmirror.functions.text import decode_text

# Hrefs that point to the current page or its parent. Hrefs that start with ? are sort links.
NAVIGATION_HREFS = ["", "..", "../"]


def is_success_status() -> Column:
    """Return whether a page's ``status`` is 2xx. False if there was no response."""
    return F.col("status").between(200, 299).eqNullSafe(True)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return ``page_url``, ``position`` and ``href`` for every anchor on pages with 2xx status."""
    attributes = html.extract_href_attributes(decode_text(F.col("body")))
    anchors = pages.filter(is_success_status()).select(
        F.col("url").alias("page_url"),
        F.posexplode(attributes).alias("position", "attribute"),
    )
    links = anchors.select(
        "page_url",
        (F.col("position") + 1).alias("position"),
        html.extract_attribute_value(F.col("attribute")).alias("href"),
    )
    return links.withColumn("href", html.decode_entities(F.col("href")))


def drop_navigation_links(links: DataFrame) -> DataFrame:
    """Drop empty, parent directory and sort links."""
    return prevent_filter_pushdown(links).filter(~_is_navigation())


def resolve_links(links: DataFrame) -> DataFrame:
    """Add each link's absolute ``url`` without its fragment; null for navigation links."""
    merged = F.when(
        ~_is_navigation(), urls.merge_urls(F.col("page_url"), _link_target())
    )
    return links.withColumn("url", merged).withColumn(
        "url", urls.remove_dot_segments(F.col("url"))
    )


def keep_descendant_links(resolved_links: DataFrame) -> DataFrame:
    """Keep only links to descendants of their page's URL, which prevents cycles."""
    return prevent_filter_pushdown(resolved_links).filter(_is_descendant())


def describe_entries(resolved_links: DataFrame) -> DataFrame:
    """Add the link target's decoded ``name``, and ``is_dir`` (true if the href ends in a slash)."""
    name = urls.percent_decode(urls.last_segment(F.col("url")))
    return resolved_links.withColumns(
        {"name": name, "is_dir": _link_target().endswith("/")}
    )


def extract_directory_entries(pages: DataFrame) -> DataFrame:
    """Return ``page_url``, ``url``, ``name`` and ``is_dir`` per entry, including duplicates."""
    links = drop_navigation_links(extract_links(pages).drop("position"))
    return describe_entries(keep_descendant_links(resolve_links(links))).drop("href")


def classify_links(links: DataFrame) -> DataFrame:
    """Classify each link's ``kind`` as navigation, outside, directory or file."""
    kind = (
        F.when(F.col("url").isNull(), "navigation")
        .when(~_is_descendant(), "outside")
        .when(F.col("is_dir"), "directory")
        .otherwise("file")
    )
    name = F.when(_is_descendant(), F.col("name"))
    entries = describe_entries(resolve_links(links))
    return entries.select(
        "page_url", "position", kind.alias("kind"), "url", name.alias("name")
    )


def _link_target() -> Column:
    return urls.strip_fragment(F.col("href"))


def _is_navigation() -> Column:
    target = _link_target()
    return target.isNull() | target.isin(NAVIGATION_HREFS) | target.startswith("?")


def _is_descendant() -> Column:
    url, page_url = F.col("url"), F.col("page_url")
    return url.startswith(page_url) & (url != page_url)
