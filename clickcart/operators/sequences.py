"""Pages that sessions view in a common order, with any other views in between."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pageview ids that one task puts in order for a session, about two hours of them.
BLOCK_IDS = 1_000_000_000


def core(path: Sequence[str], longest: int) -> list[str]:
    """A short path that holds the same sequences of up to ``longest`` pages as ``path``.

    A view is needed only by sequences that reach it no earlier from the left and
    no later from the right. It goes if the shortest of these are too long.
    """
    def reach(pages: Iterator[str]) -> Iterator[int]:
        """Pages of the shortest sequence whose first occurrence ends at each view."""
        least: dict[str, int] = {}
        for page in pages:
            own = least.get(page, 1)
            yield own
            least = {other: min(n, own + 1) for other, n in least.items()}
            least[page] = own + 1

    from_left = list(reach(iter(path)))
    kept: list[str] = []
    least: dict[str, int] = {}
    for page, left in zip(reversed(path), reversed(from_left)):
        right = least.get(page, 1)
        if left + right <= longest + 1:
            kept.append(page)
            least = {other: min(n, right + 1) for other, n in least.items()}
            least[page] = right + 1
    return kept[::-1]


def shortened(path: str, longest: int) -> Column:
    """``core`` of the paths with more than ``longest`` views; only these leave the JVM."""
    @F.pandas_udf("array<string>")
    def cores(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: None if p is None else core(list(p), longest))

    return F.coalesce(cores(F.when(F.size(path) > longest, F.col(path))), path)


def session_page_paths(views: DataFrame, longest: int) -> DataFrame:
    """``website_session_id`` and ``path``, its pages in order of their ids, shortened to their core.

    Views are put in order within blocks of ids first, so that a session that
    never ends is dealt to many tasks and leaves a short path of each block.
    """
    block = F.floor(F.col("website_pageview_id") / BLOCK_IDS).alias("block")
    in_order = F.array_sort(F.collect_set(F.struct("website_pageview_id", "pageview_url"))).pageview_url
    blocks = views.groupBy("website_session_id", block).agg(in_order.alias("part"))
    parts = F.array_sort(F.collect_list(F.struct("block", "part"))).part
    return (blocks.withColumn("part", shortened("part", longest))
            .groupBy("website_session_id").agg(F.flatten(parts).alias("path"))
            .withColumn("path", shortened("path", longest)))


def frequent_sequences(paths: DataFrame, least: int, longest: int) -> DataFrame:
    """``pages`` and ``held``: sequences of two or more pages that at least ``least`` of the rows' ``path`` hold."""
    rows = paths.count()
    if rows < least:
        return paths.select(F.col("path").alias("pages"), F.lit(0).cast("bigint").alias("held")).limit(0)
    search = PrefixSpan(minSupport=(least - 0.5) / rows, maxPatternLength=longest, sequenceCol="steps")
    found = search.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda p: F.array(p)).alias("steps")))
    return found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("held")).where(F.size("pages") > 1)


def count_holders(sequences: Sequence[Sequence[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: how many ``sessions`` of one task's ``path`` rows hold each sequence, by number.

    Sequences that begin alike are followed together, each to its first place in the path.
    """
    root: dict = {}
    for number, pages in enumerate(sequences):
        below = root
        for page in pages:
            step = below.setdefault(page, [None, {}])
            below = step[1]
        step[0] = number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for path, sessions in zip(batch.column("path").to_pylist(), batch.column("sessions").to_pylist()):
                places = defaultdict(list)
                for at, page in enumerate(path):
                    places[page].append(at)
                open_ends = [(root, 0)]
                while open_ends:
                    below, start = open_ends.pop()
                    for page, (number, further) in below.items():
                        later = bisect_left(places[page], start) if page in places else None
                        if later is not None and later < len(places[page]):
                            if number is not None:
                                held[number] += sessions
                            open_ends.append((further, places[page][later] + 1))
        yield pa.RecordBatch.from_pydict({"number": pa.array(held.keys(), pa.int64()),
                                          "sessions": pa.array(held.values(), pa.int64())})

    return count
