"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z
lower-cased. Keys of at least ``LEAST_CHARS`` characters stay only in the
smallest document id that holds them.

Hashes of the keys are range-partitioned and sorted by hash and document, so
that a task streams through them and sees the first document of each hash
before all others. The range key includes the document, so a line found in a
third of all documents is spread over many tasks; where a run of one hash
begins in an earlier task, the few rows at the border settle which document is
first. The outcome is a compressed bitmap of dropped lines per document; texts
are not part of this shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.llm.text import python_column, text_column

LEAST_CHARS = 10

# What a row of the scan says: this line is dropped; this line is the first of
# its hash in its task; a run of this hash that began in this document goes on
# to the end of the task.
DROPPED, FIRST, LAST_RUN = 0, 1, 2

SCANNED = ("state int, high bigint, low bigint, doc_id bigint, text_key bigint, line int")


def line_keys(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Two halves of each long key's hash, and the number of its line from 0."""
    high, low, places = [], [], []
    for place, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()
        if len(key) >= LEAST_CHARS and len(key.decode("utf-8", "replace")) >= LEAST_CHARS:
            digest = blake2b(key, digest_size=16).digest()
            high.append(int.from_bytes(digest[:8], "big", signed=True))
            low.append(int.from_bytes(digest[8:], "big", signed=True))
            places.append(place)
    return high, low, places


def later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of SCANNED from rows sorted by hash and document (nulls last).

    Lines outside the first document of their hash are dropped for certain, as
    an earlier document was seen in this task. The first document of the task's
    first hash may be a later one of a run that began in another task, so its
    lines are passed on as FIRST, to be settled by the borders.
    """
    schema = pa.schema([("state", pa.int32()), ("high", pa.int64()), ("low", pa.int64()),
                        ("doc_id", pa.int64()), ("text_key", pa.int64()), ("line", pa.int32())])
    run, first_doc, opening = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        known = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        docs = batch.column(2).fill_null(0).to_numpy(zero_copy_only=False)
        n = len(high)
        starts = np.ones(n, dtype=bool)
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        goes_on = run == (high[0], low[0])
        starts[0] = not goes_on
        # The place where each row's run starts; -1 for the run from the last batch.
        place = np.maximum.accumulate(np.where(starts, np.arange(n), -1))
        run_doc = np.where(place < 0, first_doc[0] if goes_on else 0, docs[place])
        run_known = np.where(place < 0, first_doc[1] if goes_on else False, known[place])
        later = (docs != run_doc) | (known != run_known)
        if run is None:
            in_opening = np.cumsum(starts) == 1
        else:
            in_opening = (np.cumsum(starts) == 0) & opening
        state = np.where(later, DROPPED, FIRST).astype(np.int32)
        take = later | in_opening
        run, first_doc = (high[-1], low[-1]), (run_doc[-1], run_known[-1])
        opening = bool(in_opening[-1])
        picked = pa.array(take)
        yield pa.RecordBatch.from_arrays(
            [pa.array(state[take]), *(batch.column(i).filter(picked) for i in range(5))], schema=schema)
    if run is not None:
        doc = int(first_doc[0]) if first_doc[1] else None
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], f.type) for v, f in
             zip((LAST_RUN, int(run[0]), int(run[1]), doc, None, None), schema)], schema=schema)


def packed(lines: list[int]) -> bytes:
    """A compressed bitmap with a bit set for each line number."""
    bits = np.zeros(max(lines) + 1, dtype=bool)
    bits[lines] = True
    return zlib.compress(np.packbits(bits).tobytes())


def dropped_lines(documents: DataFrame) -> DataFrame:
    """Per document with lines to drop: ``doc_id``, ``text_key`` and the bitmap ``dropped``.

    Rows with one ``doc_id`` count as one document; null ids form one document
    that comes after all others. ``text_key`` is the hash of a row's text, which
    tells rows with the same id apart. Documents that keep all lines have no row.
    """
    keys = text_column(lambda: line_keys, "high array<bigint>, low array<bigint>, line array<int>")
    lines = (documents.select("doc_id", F.xxhash64("text").alias("text_key"), keys.alias("k"))
             .select("doc_id", "text_key",
                     F.inline(F.arrays_zip("k.high", "k.low", "k.line"))))
    by = [F.col("high"), F.col("low"), F.col("doc_id").asc_nulls_last()]
    scanned = (lines.select("high", "low", "doc_id", "text_key", "line")
               .repartitionByRange(*by).sortWithinPartitions(*by)
               .mapInArrow(later_documents, SCANNED)).checkpoint()
    known_first = F.first("doc_id").over(
        Window.partitionBy("high", "low").orderBy(F.col("doc_id").asc_nulls_last()))
    borders = (scanned.where(F.col("state") != DROPPED).withColumn("first_doc", known_first)
               .where((F.col("state") == FIRST) & ~F.col("doc_id").eqNullSafe(F.col("first_doc"))))
    columns = ["doc_id", "text_key", "line"]
    dropped = scanned.where(F.col("state") == DROPPED).select(*columns).union(borders.select(*columns))
    return (dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "text_key",
                    python_column(lambda: packed, "binary", "lines").alias("dropped")))


def kept_text(text: bytes, dropped: bytes | None) -> tuple[bytes, int, int]:
    """The lines that stay, joined again, with the numbers of lines before and dropped."""
    lines = text.split(b"\n")
    if dropped is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), dtype=np.uint8))
    gone = set(np.flatnonzero(bits).tolist())
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone)


def kept_lines() -> Column:
    """Columns ``text``, ``n_lines`` and ``n_dropped`` from ``text`` and its bitmap ``dropped``."""
    def keep():
        def row(value: dict) -> tuple[str, int, int]:
            text, n, gone = kept_text((value["text"] or "").encode(), value["dropped"])
            return text.decode(), n, gone
        return row

    return python_column(keep, "text string, n_lines bigint, n_dropped bigint",
                         F.struct("text", "dropped"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with ``text`` reduced to the lines that stay, and two counts.

    Adds ``n_lines`` (before dropping; a null or empty text is one empty line)
    and ``n_dropped``. A null text becomes empty. Every row stays, and other
    columns pass through; ones named like the counts are replaced.
    """
    own = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    drops = dropped_lines(documents).select(F.col("doc_id").alias("_doc"), "text_key", "dropped")
    rows = documents.select(F.struct(*own).alias("_own"), "doc_id", "text",
                            F.xxhash64("text").alias("_key"))
    joined = rows.join(drops.hint("shuffle_hash"),
                       rows.doc_id.eqNullSafe(drops["_doc"]) & (rows["_key"] == drops.text_key), "left")
    return (joined.select("_own", kept_lines().alias("_kept"))
            .select("_own.*", "_kept.text", "_kept.n_lines", "_kept.n_dropped")
            .select(*[c for c in documents.columns if c in own or c == "text"], "n_lines", "n_dropped"))
