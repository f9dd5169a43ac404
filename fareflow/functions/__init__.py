"""Column expressions: everything here returns a ``Column`` and runs JVM-side.

Per-row parsing and arithmetic that a hand-written job would do in Python
(split a line, parse a time, compute a great-circle distance) is expressed
with Spark's built-in functions so it stays inside whole-stage code
generation and is NULL- and ANSI-safe.
"""

from fareflow.functions.filters import (
    drop_header_lines,
    endpoints_match,
    exclude_labels,
    mask_rejected_trips,
    trip_within_bounds,
    wellformed_line,
)
from fareflow.functions.geo import (
    coords_in_range,
    haversine_km,
    nonzero_coords,
    trip_speed,
)
from fareflow.functions.money import cents, from_cents, money, money_sum
from fareflow.functions.text import format_result_line, hour_label, parse_decimal, parse_double, split_fields
from fareflow.functions.time import (
    duration_minutes,
    hour_in_range,
    hour_of_day,
    month_of_year,
    parse_timestamp,
    positive_and_dated,
)

__all__ = [
    "cents",
    "coords_in_range",
    "drop_header_lines",
    "endpoints_match",
    "exclude_labels",
    "from_cents",
    "mask_rejected_trips",
    "parse_decimal",
    "parse_double",
    "trip_within_bounds",
    "wellformed_line",
    "duration_minutes",
    "format_result_line",
    "haversine_km",
    "hour_in_range",
    "hour_label",
    "hour_of_day",
    "money",
    "money_sum",
    "month_of_year",
    "nonzero_coords",
    "parse_timestamp",
    "positive_and_dated",
    "split_fields",
    "trip_speed",
]
