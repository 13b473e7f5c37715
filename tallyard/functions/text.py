"""Text comparison and escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, replace, rtrim

# Escape sequences for characters that text readers treat as a line ending, terminator or byte order mark.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0", "\ufeff": r"\ufeff"}
# Temporarily replaces an escaped backslash during unescaping. It never occurs as an escape sequence in escaped text.
_BACKSLASH_PLACEHOLDER = r"\_"


def normalize_key(text: Column) -> Column:
    """Normalize text into a join or grouping key that ignores case, accents and trailing spaces."""
    return collate(rtrim(text), "UNICODE_CI_AI")


def escape_line(text: Column) -> Column:
    """Escape backslashes, line breaks, NUL and U+FEFF so that the text fits on a single line."""
    for raw, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def unescape_line(text: Column) -> Column:
    """Restore the original text. This is the exact inverse of :func:`escape_line`."""
    text = replace(text, lit(r"\\"), lit(_BACKSLASH_PLACEHOLDER))
    for raw, escaped in {**_ESCAPES, "\\": _BACKSLASH_PLACEHOLDER}.items():
        text = replace(text, lit(escaped), lit(raw))
    return text
