"""Text splitting and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _quoted(sep: str) -> str:
    """A regular expression that matches ``sep`` literally.  A single
    ordinary character is left as is, which keeps Java's fast split path."""
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return "\\Q" + sep + "\\E"


def _strip_trailing(line: Column, sep: str) -> Column:
    """``line`` without its trailing run of separators."""
    if len(sep) == 1:
        return F.rtrim(line, F.lit(sep))
    return F.regexp_replace(line, "(" + _quoted(sep) + ")+\\z", "")


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every ``sep``, with no quoting, after dropping
    trailing empty fields: ``a,b,,`` has 2 fields, ``,a`` has 2 and an
    empty line or a line of separators only has none.

    This is the field rule of the reading and meter files.  Spark's
    ``split`` keeps trailing empty strings, so the trailing separators are
    removed first.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = _strip_trailing(line, sep)
    return F.when(line.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, _quoted(sep), -1))


def nth_field(line: Column | str, sep: str, n: int) -> Column:
    """The ``n``-th field (1-based) of a line, by plain text search.  It
    equals the split field whenever the line has at least ``n`` fields."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split_part(line, F.lit(sep), F.lit(n))


def field(fields: Column, i: int) -> Column:
    """The ``i``-th field (0-based) of a split line, null when absent."""
    return F.get(fields, i)


def trim_right(s: Column) -> Column:
    """Remove all trailing white space."""
    return F.regexp_replace(s, "\\s+\\z", "")


def type_slug(s: Column) -> Column:
    """A sensor type without spaces: ``natural gas`` gives ``naturalgas``."""
    return F.replace(s, F.lit(" "), F.lit(""))


def csv_field(s: Column) -> Column:
    """One CSV field: null as empty, and text holding ``,`` or ``"``
    wrapped in quotes with inner quotes doubled."""
    text = F.coalesce(s.cast("string"), F.lit(""))
    needs_quotes = text.contains(",") | text.contains('"')
    return F.when(
        needs_quotes,
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(text)


def format_line(cols: list[Column], sep: str) -> Column:
    """Join already formatted fields into one delimited line.  Nulls become
    empty fields (``concat_ws`` alone would skip them)."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
