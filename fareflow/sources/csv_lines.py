"""Raw CSV lines to typed rows, entirely with column expressions.

A trip feed sometimes arrives as text: one CSV line per row, with a header
that recurs mid-file, blank lines, truncated lines, junk, quoted flags and
impossible timestamps. These functions split each line on commas outside
double quotes, validate every field against its column's type, and either
classify the line by its first defect or turn it into a typed row. All of it
is Spark SQL expressions (``split``, ``rlike``, ``try_cast``), so it runs in
generated code on the executors and scales with the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from fareflow.operators.ranking import rows_where
from fareflow.functions.time import (
    ISO_MILLIS_PATTERN,
    ISO_SECONDS_PATTERN,
    SPACE_SECONDS_PATTERN,
)
from fareflow.schemas import (
    GPS_TRIP_FIELDS,
    GPS_TRIP_HEADER,
    YELLOW_TRIP_FIELDS,
    YELLOW_TRIP_HEADER,
    ZONE_FIELDS,
)

# A comma and the CSV field after it: either a quoted string (inner quotes
# doubled) or a run of characters other than commas. Matched against the line
# with a comma put in front, every match consumes its comma, so empty fields
# (including leading ones) are never skipped. The possessive repeat keeps the
# matcher from going one level deeper for every quoted character.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'

# Line classes, in the order the checks apply.
LINE_CLASSES = ("header", "blank", "short", "long", "bad_timestamp", "bad_number", "ok")


@dataclass(frozen=True)
class LineLayout:
    """How one raw CSV file is laid out and what a valid time looks like."""

    fields: tuple[tuple[str, str], ...]
    header: str
    # Regular expressions a timestamp field must match to be accepted.
    timestamp_patterns: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.fields)


# The zoned trip file: ISO timestamps with milliseconds.
YELLOW_LINES = LineLayout(YELLOW_TRIP_FIELDS, YELLOW_TRIP_HEADER, (ISO_MILLIS_PATTERN,))
# The GPS trip file as converted to a table: space or ISO 'T' timestamps.
GPS_LINES = LineLayout(GPS_TRIP_FIELDS, GPS_TRIP_HEADER, (SPACE_SECONDS_PATTERN, ISO_SECONDS_PATTERN))
# The GPS trip file under the strict triage rule: space-separated only.
GPS_LINES_STRICT = LineLayout(GPS_TRIP_FIELDS, GPS_TRIP_HEADER, (SPACE_SECONDS_PATTERN,))


def split_csv_line(line: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes.

    Lines without a quote (nearly all of them) take a plain split; only
    quoted lines pay for matching fields with a regular expression, which is
    linear in the line length.
    """
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)).otherwise(
        F.split(line, ",", -1)
    )


def unquote(text: Column) -> Column:
    """Strip the enclosing double quotes of a field and undouble inner quotes."""
    inner = F.regexp_extract(text, r'^"(.*)"$', 1)
    return F.when(text.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(text)


def _valid(text: Column, kind: str, timestamp_patterns: tuple[str, ...]) -> Column:
    """Whether unquoted field text is a value of the column kind."""
    if kind in ("int", "bigint"):
        return text.rlike(INTEGER_PATTERN) & text.try_cast(kind).isNotNull()
    if kind == "double":
        return text.rlike(DECIMAL_PATTERN)
    if kind == "timestamp_ntz":
        shape = F.lit(False)
        for pattern in timestamp_patterns:
            shape = shape | text.rlike(pattern)
        return shape & text.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def _typed(raw: Column, text: Column, kind: str) -> Column:
    """Typed value of a field; an empty (unquoted) field is NULL."""
    value = text if kind == "string" else text.try_cast(kind)
    return F.when(raw != "", value)


def with_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add ``_fields`` (raw field texts) and ``_unquoted`` to a lines table."""
    quoted = F.col("value").contains('"')
    return lines.withColumn("_fields", split_csv_line(F.col("value"))).withColumn(
        "_unquoted", F.when(quoted, F.transform("_fields", unquote)).otherwise(F.col("_fields"))
    )


# Field shapes for the whole-line fast path; each accepts only text that the
# per-field checks also accept (the integer widths keep values in range).
_FAST_FIELD = {
    "int": r"[+-]?\d{1,9}",
    "bigint": r"[+-]?\d{1,18}",
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
    "string": r'[^,"]*',
}


def _fast_ok(layout: LineLayout, empty_timestamp_ok: bool) -> Column:
    """Whether an unquoted line is well-formed, tested with one anchored
    regular expression plus a real-date check of its time fields.

    It accepts a subset of the lines the per-field rules accept, so a line
    it accepts is ``ok``; every other line goes through the per-field
    classification. Most lines of a feed take this path.
    """
    parts = []
    for _, kind in layout.fields:
        if kind == "timestamp_ntz":
            shape = "|".join(p.strip("^$") for p in layout.timestamp_patterns)
            parts.append(f"(?:{shape})?" if empty_timestamp_ok else f"(?:{shape})")
        elif kind == "string":
            parts.append(_FAST_FIELD[kind])
        else:
            parts.append(f"(?:{_FAST_FIELD[kind]})?")
    ok = F.col("value").rlike("^" + ",".join(parts) + "$")
    for i, (_, kind) in enumerate(layout.fields):
        if kind == "timestamp_ntz":
            real = _raw_field(i).try_cast("timestamp_ntz").isNotNull()
            ok = ok & ((_raw_field(i) == "") | real if empty_timestamp_ok else real)
    return ok


def _raw_field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def line_class(layout: LineLayout, empty_timestamp_ok: bool = False) -> Column:
    """Class of a line (see ``LINE_CLASSES``) by its first defect.

    Expects the columns added by ``with_fields``. A timestamp field must be a
    real date-time in one of the layout's shapes; with
    ``empty_timestamp_ok`` an empty one counts as NULL instead. Any other
    non-empty numeric field must be a number of its column's kind (``NaN``
    is not).
    """
    value = F.col("value")
    raw = F.col("_fields")
    text = F.col("_unquoted")
    n = F.size(raw)
    ts_ok = F.lit(True)
    num_ok = F.lit(True)
    for i, (_, kind) in enumerate(layout.fields):
        r, t = F.get(raw, i), F.get(text, i)
        if kind == "timestamp_ntz":
            ok = _valid(t, kind, layout.timestamp_patterns)
            if empty_timestamp_ok:
                ok = (r == "") | ok
            ts_ok = ts_ok & ok
        elif kind != "string":
            num_ok = num_ok & ((r == "") | _valid(t, kind, layout.timestamp_patterns))
    return (
        F.when(_fast_ok(layout, empty_timestamp_ok), "ok")
        .when(value == layout.header, "header")
        .when(value.rlike(r"^\s*$"), "blank")
        .when(n < layout.width, "short")
        .when(n > layout.width, "long")
        .when(~ts_ok, "bad_timestamp")
        .when(~num_ok, "bad_number")
        .otherwise("ok")
    )


def typed_columns(layout: LineLayout) -> list[Column]:
    """The layout's typed columns, from the columns added by ``with_fields``."""
    raw = F.col("_fields")
    text = F.col("_unquoted")
    return [
        _typed(F.get(raw, i), F.get(text, i), kind).alias(name)
        for i, (name, kind) in enumerate(layout.fields)
    ]


def classify_lines(lines: DataFrame, layout: LineLayout, empty_timestamp_ok: bool = False) -> DataFrame:
    """Each line with its class: columns ``value`` and ``line_class``."""
    return with_fields(lines.select("value"), layout.width).select(
        "value", line_class(layout, empty_timestamp_ok).alias("line_class")
    )


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Every line with its class and, for well-formed lines, its typed values.

    Columns: ``value``, ``line_class`` and the layout's columns. Empty
    timestamps are NULLs here, as for any other empty field. Well-formed data
    lines have class ``ok``; ``header`` and ``blank`` lines are not data.
    """
    return with_fields(lines.select("value"), layout.width).select(
        "value",
        line_class(layout, empty_timestamp_ok=True).alias("line_class"),
        *typed_columns(layout),
    )


def well_formed_rows(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Typed rows of the well-formed data lines, one per line, in layout order."""
    fields = with_fields(lines.select("value"), layout.width)
    ok = line_class(layout, empty_timestamp_ok=True) == "ok"
    return rows_where(fields, ok, typed_columns(layout))


def malformed_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Data lines that are not well-formed, with their text and class."""
    fields = with_fields(lines.select("value"), layout.width)
    cls = line_class(layout, empty_timestamp_ok=True)
    return rows_where(
        fields.select("value", cls.alias("line_class")),
        ~F.col("line_class").isin("ok", "header", "blank"),
        [F.col("value").alias("line"), F.col("line_class").alias("reason")],
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """The zone lookup from its quoted CSV lines.

    Double quotes enclose strings, which may hold commas; an empty unquoted
    field is NULL; strings are kept exactly as quoted (inner commas, accents,
    trailing blanks). Blank lines and the header (whose id is not a number)
    yield no row.
    """
    parsed = with_fields(lines.select("value"), len(ZONE_FIELDS))
    raw, text = F.col("_fields"), F.col("_unquoted")
    cols = [
        _typed(F.get(raw, i), F.get(text, i), kind).alias(name)
        for i, (name, kind) in enumerate(ZONE_FIELDS)
    ]
    return parsed.select(*cols).where(F.col("LocationID").isNotNull())
