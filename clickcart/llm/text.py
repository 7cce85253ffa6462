"""Text helpers shared by the corpus operators.

A *word* is a run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``. ``bytes.split()`` and ``bytes.strip()`` use exactly that
set, so the helpers work on UTF-8 bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
NON_ASCII = bytes(range(128, 256))

# Values that are converted to Python objects at a time.
SLICE_ROWS = 256

TEXT_STATS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_distinct_words bigint, n_upper bigint, n_digits bigint, "
    "n_marks bigint"
)


def python_values(values: pa.Array) -> list:
    """An Arrow array's values: texts as UTF-8 bytes, and arrays of numbers as lists."""
    if pa.types.is_string(values.type):
        values = values.cast(pa.binary())
    if pa.types.is_list(values.type) and pa.types.is_integer(values.type.value_type):
        numbers, ends = values.values.to_numpy(), values.offsets.to_numpy()
        rows = [numbers[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
        return [r if v else None for r, v in zip(rows, values.is_valid().to_numpy(False))]
    return values.to_pylist()


def batch_column(make: Callable[[], Callable[[list], Any]], returns: str,
                 column: str | Column, empty: Any = None) -> Column:
    """A column computed by Python from slices of ``column``, received in Arrow batches.

    ``make`` runs once per task, so models are loaded once. It returns the
    function applied to each list of values, in which nulls are replaced by
    ``empty``; that gives a value per value, structs as tuples in field order.
    The column counts as non-deterministic, which keeps Spark from computing it
    twice when a later filter or column uses it.
    """
    kind = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = make()
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                values = python_values(batch.slice(start, SLICE_ROWS))
                rows = convert([empty if v is None else v for v in values])
                if pa.types.is_struct(arrow):
                    fields = [arrow.field(i) for i in range(arrow.num_fields)]
                    yield pa.StructArray.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], fields=fields)
                else:
                    yield pa.array(rows, arrow)

    return F.arrow_udf(run, kind).asNondeterministic()(column)


def python_column(make: Callable[[], Callable[[Any], Any]], returns: str,
                  column: str | Column, empty: Any = None) -> Column:
    """A batch_column whose function takes one value at a time."""
    def make_batch():
        convert = make()
        return lambda values: [convert(v) for v in values]

    return batch_column(make_batch, returns, column, empty)


def text_column(make: Callable[[], Callable[[bytes], Any]], returns: str,
                column: str | Column = "text") -> Column:
    """A python_column over the UTF-8 bytes of each whole text; a null text counts as empty."""
    return python_column(make, returns, column, empty=b"")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def text_stats(text: bytes) -> tuple[int, ...]:
    """The counts named in TEXT_STATS for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def without(drop: bytes) -> int:
        return len(text) - len(text.translate(None, drop))

    spaces, upper, digits = without(SPACES), without(UPPER), without(DIGITS)
    # Bytes 0x80-0xBF continue a code point that an earlier byte began.
    continued = without(bytes(range(0x80, 0xC0)))
    marks = len(text.translate(None, SPACES + UPPER + LOWER + DIGITS + NON_ASCII))
    return (len(words), len(text) - spaces - continued, without(SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_window_words(words), len(set(words)),
            upper, digits, marks)


def with_text_stats(documents: DataFrame) -> DataFrame:
    """Adds the struct ``stats`` of TEXT_STATS counts over each whole text."""
    return documents.withColumn("stats", text_column(lambda: text_stats, TEXT_STATS))
