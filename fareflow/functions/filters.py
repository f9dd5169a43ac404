"""Row predicates shared by the jobs; each returns a boolean ``Column``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions._cols import as_col


def wellformed_line(fields: Column | str, min_fields: int, ts_fields: Iterable[int] = ()) -> Column:
    """A split line has at least ``min_fields`` fields and a space in each of
    the timestamp fields (positions from 0). Never fails on a short line."""
    fields = as_col(fields)
    ok = F.size(fields) >= min_fields
    for i in ts_fields:
        ok = ok & F.coalesce(F.get(fields, i).contains(" "), F.lit(False))
    return ok


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Remove every line equal to the header, wherever it recurs."""
    return lines.where(F.col(column) != header)


def exclude_labels(c: Column | str, labels: Iterable[str]) -> Column:
    """The value is not one of ``labels``; NULL fails too."""
    return F.coalesce(~as_col(c).isin(*labels), F.lit(False))


def endpoints_match(a: Column | str, b: Column | str, same: bool = True) -> Column:
    """Two ends agree (``same``) or differ; a NULL on either side fails."""
    a, b = as_col(a), as_col(b)
    cond = (a == b) if same else (a != b)
    return F.coalesce(cond, F.lit(False))


def trip_within_bounds(
    km: Column | str,
    minutes: Column | str,
    km_range: tuple[float | None, float | None] = (None, None),
    minutes_range: tuple[float | None, float | None] = (None, None),
    closed: bool = False,
) -> Column:
    """Distance and duration inside open (or ``closed``) ranges; a ``None``
    bound is no limit and a NULL value fails."""
    km, minutes = as_col(km), as_col(minutes)
    cond = km.isNotNull() & minutes.isNotNull()
    for value, (low, high) in ((km, km_range), (minutes, minutes_range)):
        if low is not None:
            cond = cond & ((value >= low) if closed else (value > low))
        if high is not None:
            cond = cond & ((value <= high) if closed else (value < high))
    return cond


def mask_rejected_trips(km: Column | str, minutes: Column | str, ok: Column) -> tuple[Column, Column]:
    """Keep (km, minutes) for an accepted trip and turn a rejected or
    unparseable one into (0, 0), so the row still counts for its key."""
    keep = F.coalesce(ok, F.lit(False))
    return (
        F.when(keep, as_col(km)).otherwise(F.lit(0.0)),
        F.when(keep, as_col(minutes)).otherwise(F.lit(0.0)),
    )
