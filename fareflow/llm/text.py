"""Words, and reading Arrow batches in small slices.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; only the letters A-Z are lower-cased. Every operator
that counts or compares words uses this definition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows turned into Python objects at a time, so that a batch of long texts
#: is never held twice.
SLICE_ROWS = 256


def lower_words(text: str) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
