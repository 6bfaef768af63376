"""Text expressions: statement extraction by UTF-16 byte offsets and one-line display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_slice(text: Column, start: Column, end: Column) -> Column:
    """The part of ``text`` between two byte offsets of its UTF-16 form.

    ``start`` is the byte offset of the first character; ``end`` is the byte offset of the
    last character (inclusive), or -1 for the end of the text. The text is encoded, cut as
    bytes and decoded again, so characters outside the basic plane count as two units just
    as in the offsets.
    """
    raw = F.encode(text, "UTF-16LE")
    length = F.when(end == -1, F.octet_length(raw) - start).otherwise(end - start + 2)
    return F.decode(F.substr(raw, start + 1, length), "UTF-16LE")


def one_line(text: Column, max_chars: int | None = None) -> Column:
    """Replace each CR and LF with a blank; optionally keep the first ``max_chars`` characters."""
    flat = F.translate(text, "\r\n", "  ")
    return F.substring(flat, 1, max_chars) if max_chars else flat
