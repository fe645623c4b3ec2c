"""Trimming and decoding text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode whitespace character; the last one is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
REPLACEMENT_CHARACTER = "\ufffd"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, preserving nulls.

    Trimming by a character set is slow, so it is only a fallback for the few values that do not
    start and end with printable ASCII after plain spaces are trimmed.
    """
    trimmed = F.trim(text)
    last_byte = F.substring(trimmed.cast("binary"), -1, 1)
    is_fully_trimmed = trimmed.between("!", "~") & last_byte.between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(is_fully_trimmed, trimmed).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def text_or_null(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    trimmed = trim_space(text)
    return F.when(trimmed != "", trimmed)


def trimmed_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text on a full match, else null. ``pattern`` must not match whitespace."""
    anchored = rf"^(?:{pattern})\z"
    fast_trim = F.trim(text)
    full_trim = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(fast_trim.rlike(anchored), fast_trim).when(
        full_trim.rlike(anchored), full_trim
    )


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; return false for null."""
    starts_printable = F.ltrim(text).between("!", "~")
    return text.isNotNull() & (
        starts_printable | (F.ltrim(text, F.lit(WHITE_SPACE)) != "")
    )


def column_name(header: Column) -> Column:
    """Normalize a header to a column name: trim, lowercase and replace each space with ``_``."""
    name = F.translate(
        trim_space(header), string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )
    # Spark builds its Unicode case tables on first use, which takes seconds on each executor.
    return F.when(F.octet_length(name) == F.length(name), name).otherwise(F.lower(name))


def decode_text(content: Column) -> Column:
    """Decode content as UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD already in the text is
    escaped before the replacement characters are removed.
    """
    escapes = [("\x01", "\x010"), (REPLACEMENT_CHARACTER, "\x011")]
    text = repaired = content.cast("string")
    for literal, escaped in escapes:
        repaired = F.replace(repaired, F.lit(literal), F.lit(escaped))
    repaired = F.replace(F.make_valid_utf8(repaired), F.lit(REPLACEMENT_CHARACTER))
    for literal, escaped in reversed(escapes):
        repaired = F.replace(repaired, F.lit(escaped), F.lit(literal))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def decode_utf8_strict(content: Column) -> Column:
    """Decode content as UTF-8; return null if any byte is invalid."""
    return F.try_validate_utf8(content.cast("string"))


def fingerprint(content: Column) -> Column:
    """Return a SHA-256 digest, so content can be compared and grouped without shuffling it."""
    return F.unhex(F.sha2(content, 256))
