"""Extract anchor hrefs from HTML.

A single regex consumes all markup in document order, so anchors inside comments, scripts or
quoted values are ignored. Its quantifiers are possessive, and unclosed markup extends to the
end of the page, so matching takes linear time.
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmirror.functions.text import REPLACEMENT_CHARACTER

_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ASSIGNMENT = rf"(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_ASSIGNMENT}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_NAME_END = r"(?=[\s/>])"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = rf"(script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}|\z)"
_ANCHOR = rf"a{_NAME_END}({_ATTRIBUTES}>)"
_OTHER_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"
_MARKUP = f"(?is)<(?:{_COMMENT}|{_RAW_TEXT}|{_ANCHOR}|{_OTHER_TAG}|{_DECLARATION})"

_HREF_OR_OTHER = rf"(?i)(href(?=[\s/>=]){_ASSIGNMENT})|{_ATTRIBUTE}"

# Decode only complete entity names in attributes, so a query such as ?a=1&copy=2 stays intact.
_ENTITY_OR_TEXT = "&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]*[;=]?|[^&]+"

# HTML5 named entities, and the numeric references HTML5 treats as Windows-1252 or as invalid.
_ENTITIES = {f"&{name}": text for name, text in html.entities.html5.items()}
_CHARREF_OVERRIDES = {
    code: html.unescape(f"&#{code};") for code in [0, *range(0x80, 0xA0)]
}


def extract_href_attributes(page: Column) -> Column:
    """Return an array of the raw ``href`` attributes of a page's anchors, in document order."""
    anchors = F.array_join(F.regexp_extract_all(page, F.lit(_MARKUP), 2), "")
    return F.array_remove(F.regexp_extract_all(anchors, F.lit(_HREF_OR_OTHER), 1), "")


def extract_attribute_value(attribute: Column) -> Column:
    """Return the unquoted value of a ``name=value`` attribute, or null if it has no value."""
    value = F.regexp_extract(attribute, r"""(?s)=\s*+(["']?+)(.*)\1\z""", 2)
    return F.when(attribute.contains("="), value)


def decode_entities(value: Column) -> Column:
    """Decode HTML character references such as ``&amp;`` and ``&#46;`` in a single pass."""
    tokens = F.transform(
        F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0), _decode_token
    )
    return F.when(value.contains("&"), F.array_join(tokens, "")).otherwise(value)


def _decode_token(piece: Column) -> Column:
    hexadecimal = F.regexp_extract(piece, r"^&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    decimal = F.regexp_extract(piece, "^&#([0-9]+)", 1)
    code = (
        F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10))
        .otherwise(decimal)
        .try_cast("int")
    )
    is_unicode_scalar = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numeric = F.coalesce(
        _look_up(_CHARREF_OVERRIDES, code.cast("string")),
        F.when(is_unicode_scalar, F.format_string("%c", code)),
        F.lit(REPLACEMENT_CHARACTER),
    )
    named = F.when(piece.startswith("&"), _look_up(_ENTITIES, piece))
    return F.when(piece.startswith("&#"), numeric).otherwise(F.coalesce(named, piece))


def _look_up(mapping: dict, key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), key
    )
