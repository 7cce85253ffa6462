"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

The score of a row is its inner product with the anchor. Each anchor's best rows
of the same label are its positives, and each positive opens a window of scores,
by default from 30 to 90 percent of its own, whose highest rows of other labels
are the negatives.

*Index.* Vectors are cut in two halves, and each half has a small codebook. A
cell holds the rows nearest to one codeword in either half. Rows are dealt to
shards by a hash, so that a group of copies spreads, and lie in the order of
their cells there.

*Search.* Blocks of anchors meet every shard. The most that a cell's rows can
score is the sum of two half scores, each that of the codeword and what its
radius can add. A heap yields the cells from the highest sum down without
working out all of them, and the search ends once no later cell can change a
window. The results of all shards are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

POSITIVES = 5
NEGATIVES = 10
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90

SHARD_ROWS = 32_768
BLOCK_ANCHORS = 512
# The codebooks are fitted on about this many rows; every row is indexed.
SAMPLE_ROWS = 20_000
CODEWORDS = 16
FITTING_STEPS = 10
# Relative slack of bounds against rounding.
ROUNDING = 1e-9

SHARD_FIELDS = ("ids", "labels", "vectors", "cells", "radii")
SHARD = "shard int, " + ", ".join(f"{c} binary" for c in SHARD_FIELDS)
NEAR = "anchor_id bigint, positive_id bigint, positive_score double"
FAR = "anchor_id bigint, positive_id bigint, positive_score double, negative_id bigint, negative_score double"


class Codebooks(NamedTuple):
    """Codewords of the leading and the other half of the vectors."""

    lead: np.ndarray
    rest: np.ndarray

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.lead.shape[1]
        return rows[:, :cut], rows[:, cut:]


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of at least ``width`` numbers; missing ones are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    flat = vectors.flatten().to_numpy().astype(float)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def squared_distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.square(rows).sum(axis=1)[:, None] - 2 * rows @ words.T + np.square(words).sum(axis=1))


def codewords(rows: np.ndarray) -> np.ndarray:
    """Means of groups of near rows, from evenly spaced rows on."""
    words = rows[np.linspace(0, len(rows) - 1, min(CODEWORDS, len(rows))).astype(int)]
    for _ in range(FITTING_STEPS):
        nearest = squared_distances(rows, words).argmin(axis=1)
        groups = [rows[nearest == k] for k in range(len(words))]
        words = np.array([g.mean(axis=0) if len(g) else w for g, w in zip(groups, words)])
    return words


def cells_by_bound(lead: np.ndarray, rest: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(lead[i] + rest[j], i, j) from the highest sum down.

    A pair enters the heap once the pairs before it in both orders have left,
    so the heap stays as small as one codebook.
    """
    first, second = np.argsort(-lead, kind="stable").tolist(), np.argsort(-rest, kind="stable").tolist()
    a, b = lead[first].tolist(), rest[second].tolist()
    heap = [(-(a[0] + b[0]), 0, 0)]
    seen = [0] * len(a)  # for each i, how many j have left the heap
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, first[i], second[j]
        seen[i] = j + 1
        if j + 1 < len(b) and (i == 0 or seen[i - 1] > j + 1):
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if i + 1 < len(a) and seen[i + 1] == j:
            heappush(heap, (-(a[i + 1] + b[j]), i + 1, j))


class Shard:
    """Rows in the order of their cells, searched from the most promising cell on."""

    def __init__(self, row: dict, books: Codebooks):
        self.ids, self.labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.ends = np.frombuffer(row["cells"], dtype=np.int64).tolist()
        self.radii = np.frombuffer(row["radii"]).reshape(2, -1)
        self.books = books
        self.length = float(np.sqrt(np.square(self.vectors).sum(axis=1).max()))

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]],
             most: int) -> list[list[tuple[int, float]]]:
        """For each window, (id, score) of its first ``most`` wanted rows by score, then id.

        Windows are the least and the greatest score, in hundredths.
        """
        width = self.vectors.shape[1]
        own = np.zeros(width)
        own[:len(anchor)] = anchor[:width]
        bounds = []
        for part, words, radius in zip(self.books.halves(own[None]), self.books, self.radii):
            near = words @ part[0, :words.shape[1]]
            bounds.append(np.where(radius >= 0, near + np.linalg.norm(part) * radius, -np.inf))
        slack = ROUNDING * self.length * np.linalg.norm(own)
        scores, visited, check = np.full(len(self.ids), -np.inf), 0, 8

        def within(low: float, high: float) -> np.ndarray:
            places = np.flatnonzero(wanted & (scores > -np.inf))
            hundredths = 100 * scores[places]
            return places[(hundredths >= low) & (hundredths <= high)]

        def settled(low: float, high: float, bound: float) -> bool:
            """Whether no row that scores at most ``bound`` can be among the first of a window."""
            known = scores[within(low, high)] if 100 * bound >= low else None
            return known is None or len(known) >= most and np.partition(known, -most)[-most] > bound

        for bound, i, j in cells_by_bound(*bounds):
            cell = i * len(self.books.rest) + j
            start, end = self.ends[cell], self.ends[cell + 1]
            if start == end:
                continue
            # Looks at the windows grow rarer, as each one costs about as much as a visit to many cells.
            if visited == check:
                check += max(8, check // 4)
                if all(settled(*w, bound + slack) for w in windows):
                    break
            scores[start:end] = self.vectors[start:end] @ own
            visited += 1
        return [self.first(scores, within(*w), most) for w in windows]

    def first(self, scores: np.ndarray, places: np.ndarray, most: int) -> list[tuple[int, float]]:
        if len(places) > most:
            places = places[scores[places] >= np.partition(scores[places], -most)[-most]]
        places = places[np.lexsort((self.ids[places], -scores[places]))][:most]
        return list(zip(self.ids[places].tolist(), scores[places].tolist()))


def one_of_each_id(table: pa.Table) -> pa.Table:
    """Rows by id; of rows that share an id the one of the least label, then vector."""
    table = table.sort_by([("vec_id", "ascending"), ("label", "ascending")])
    ids = table.column("vec_id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    keys = [(*r.values(), i) for i, r in enumerate(table.select(["vec_id", "label", "embedding"]).to_pylist())]
    order = sorted(keys)
    return table.take([k[-1] for n, k in enumerate(order) if not n or order[n - 1][0] != k[0]])


def packed(table: pa.Table, vectors: np.ndarray, order: np.ndarray) -> dict:
    ids, labels = (table.column(c).to_numpy()[order].astype(np.int64).tobytes() for c in ("vec_id", "label"))
    return {"ids": [ids], "labels": [labels], "vectors": [vectors[order].tobytes()]}


def index(rows: DataFrame, count: int, books: Codebooks) -> DataFrame:
    """The shards of all rows, written once and read by both searches."""
    def pack(keys: tuple, table: pa.Table) -> pa.Table:
        table = one_of_each_id(table)
        vectors = matrix(table.column("embedding").combine_chunks(), sum(w.shape[1] for w in books))
        cell, radii = np.zeros(len(vectors), dtype=np.int64), []
        for part, words in zip(books.halves(vectors), books):
            wide = np.zeros((len(words), part.shape[1]))
            wide[:, :words.shape[1]] = words
            nearest = squared_distances(part, wide).argmin(axis=1)
            distance = np.linalg.norm(part - wide[nearest], axis=1)
            radius = np.full(CODEWORDS, -1.0)  # of a codeword without rows
            np.maximum.at(radius, nearest, distance)
            cell = cell * len(words) + nearest
            radii.append(radius[:len(words)])
        order = np.argsort(cell, kind="stable")
        ends = np.searchsorted(cell[order], np.arange(len(books.lead) * len(books.rest) + 1))
        return pa.table({"shard": pa.array([keys[0].as_py()], pa.int32()), **packed(table, vectors, order),
                         "cells": [ends.astype(np.int64).tobytes()], "radii": [np.concatenate(radii).tobytes()]})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // SHARD_ROWS))).cast("int")
    return rows.withColumn("shard", shard).groupBy("shard").applyInArrow(pack, SHARD).checkpoint()


def searched(shards: DataFrame, anchors: DataFrame, blocks: int, books: Codebooks, schema: str,
             search: Callable[[Shard, dict], Iterator[tuple]]) -> DataFrame:
    """What ``search`` yields for every pair of a shard and an anchor.

    Anchors, being few, travel to all shards, in ``blocks`` of bounded size.
    """
    fields = to_arrow_schema(_parse_datatype_string(schema))

    def pack(_: tuple, table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return pa.table({"anchors": [sink.getvalue().to_pybytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard({c: batch.column(c)[i].as_buffer() for c in SHARD_FIELDS}, books)
                block = pa.ipc.open_stream(batch.column("anchors")[i].as_buffer()).read_all()
                found = [row for anchor in block.to_pylist() for row in search(shard, anchor)]
                columns = zip(*found) if found else [[] for _ in fields]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    packed_blocks = (anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)))
                     .applyInArrow(pack, "anchors binary"))
    last = shards.agg(F.max("shard")).first()[0]
    everywhere = packed_blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    return shards.join(everywhere, "shard").mapInArrow(run, schema)


def first_rows(found: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The first ``most`` rows of each key by score, then id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST_PERCENT, highest: int = HIGHEST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, positive_score, negative_id, negative_score, rank`` of each negative.

    ``vectors`` has ``vec_id``, a whole-numbered ``label`` and ``embedding``;
    ``anchors`` says which of its rows are anchors. Rows with a null in these
    columns or in the vector, or with a non-finite number, take no part; of rows
    that share an id one does, that of the least label, then vector. Numbers
    that a shorter vector lacks count as 0. Equal scores are ranked by id.
    Anchors without a positive, and positives without a negative in their
    window, have no rows. Scores are exact as long as they are whole and below
    2**53 times a hundredth.
    """
    spark = vectors.sparkSession
    plain = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"), anchors.alias("anchor"))
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = plain.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    count, asked = rows.agg(F.count("*"), F.count(F.when(F.col("anchor"), 1))).first()
    if not asked:
        return spark.createDataFrame([], FAR).withColumn("rank", F.lit(1))
    share = min(1.0, SAMPLE_ROWS / count)
    picked = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_003)) <= int(share * 1_000_003)
    sample = matrix(rows.where(picked).select("embedding").toArrow().column(0).combine_chunks())
    cut = sample.shape[1] // 2
    books = Codebooks(codewords(sample[:, :cut]), codewords(sample[:, cut:]))
    shards = index(rows.drop("anchor"), count, books)

    blocks = -(-asked // BLOCK_ANCHORS)
    asking = (rows.where("anchor").select("vec_id", "label", "embedding")
              .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
              .applyInArrow(lambda _, table: one_of_each_id(table), "vec_id bigint, label bigint, embedding array<double>")
              .withColumnRenamed("vec_id", "anchor_id")).checkpoint()

    def best_of_label(shard: Shard, anchor: dict) -> Iterator[tuple]:
        wanted = (shard.labels == anchor["label"]) & (shard.ids != anchor["anchor_id"])
        for found in shard.best(np.array(anchor["embedding"]), wanted, [(-np.inf, np.inf)], positives)[0]:
            yield anchor["anchor_id"], *found

    near = searched(shards, asking, blocks, books, NEAR, best_of_label)
    near = first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = near.groupBy("anchor_id").agg(  # at most ``positives`` entries
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = asking.join(windows, "anchor_id").checkpoint()

    def best_of_windows(shard: Shard, anchor: dict) -> Iterator[tuple]:
        known = [tuple(p.values()) for p in anchor["positives"]]
        found = shard.best(np.array(anchor["embedding"]), shard.labels != anchor["label"],
                           [(lowest * score, highest * score) for _, score in known], negatives)
        for positive, rows_found in zip(known, found):
            for row in rows_found:
                yield anchor["anchor_id"], *positive, *row

    far = searched(shards, asking, blocks, books, FAR, best_of_windows)
    return first_rows(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
