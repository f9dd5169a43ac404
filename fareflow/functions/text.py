"""Text expressions for raw lines and rendered report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions._cols import as_col

# A decimal number as CSV writers print it: optional sign, digits with an
# optional fraction, optional exponent. NaN and Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    return F.split(as_col(line), _regex_escape(sep), -1)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; NULL past the end."""
    return F.get(fields, i)


def parse_decimal(text: Column | str) -> Column:
    """Text to double when it is a plain decimal number that a double can
    hold, else NULL."""
    text = as_col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def hour_label(ts_text: Column | str) -> Column:
    """The text between the first space and the next colon, unvalidated."""
    return F.regexp_extract(as_col(ts_text), r"^[^ ]* ([^:]*)", 1)


def format_result_line(fmt: str, *cols: Column | str) -> Column:
    """Render a row as text with a ``printf``-style format."""
    return F.format_string(fmt, *[as_col(c) for c in cols])


def parse_double(text: Column | str) -> Column:
    """Text to double as a CSV reader would cast it; NULL when it does not
    convert (``NaN`` and ``Infinity`` do convert)."""
    return as_col(text).try_cast("double")
