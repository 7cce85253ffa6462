"""Near-duplicate documents by Order MinHash, verified by banded alignment.

Documents are compared as sequences of five-word shingles. Their similarity is
the number of shingles that an alignment of both sequences matches in order,
over the number of shingles in either; documents of similarity 0.8 or more are
linked, and linked documents form groups.

*Candidates.* Every shingle carries its occurrence number within the text. A
sketch takes the two least of them under a random order and keeps them in text
order, so that it agrees when both the shingles and their order do. Documents
with one of their sketches in common share a bucket.

*Links.* The smallest id of a bucket stands for it. First every document is
compared with the one of these that it shares most buckets with, which joins
most of a group however large it is. What can still be
missing are links between documents of one bucket that are not yet in one
group. Those are searched in blocks of bounded size, where a bound on the
similarity from shingle histograms leaves few pairs to be aligned: at first only
as many as would join the groups, then all that are still in different groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.graph import components
from clickcart.llm.text import python_column, text_column

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 2
HISTOGRAM = 1_024
COARSE = 8
BLOCK_ROWS = 2_000

SKETCH = "same binary, size int, sketches array<bigint>, histogram binary"

_RANDOM = np.random.default_rng(2019).integers(0, 2**63, (2, SKETCHES + SHINGLE), dtype=np.uint64)
_MIX, _ODD = _RANDOM[0], _RANDOM[1] * np.uint64(2) + np.uint64(1)


def shuffled_bits(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each shingle in text order; a text of fewer words is one shingle."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(own))
    n = len(own) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += own[i:i + n] * _ODD[SKETCHES + i]
    return shuffled_bits(total)


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hashes that also tell a shingle's first occurrence from its second, and so on."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    if len(starts) == len(ordered):
        return shingles
    number = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    labelled = np.empty_like(shingles)
    labelled[order] = shuffled_bits(ordered + number.astype(np.uint64) * _ODD[0])
    return labelled


def sketch(text: bytes) -> tuple:
    """The fields of SKETCH; a text without words has size 0 and no sketches."""
    words = text.lower().split()
    same = blake2b(b" ".join(words), digest_size=16).digest()
    if not words:
        return same, 0, [], b""
    labelled = occurrence_labelled(shingle_hashes(words))
    keys = []
    for i in range(SKETCHES):
        order = (labelled ^ _MIX[i]) * _ODD[i]
        order ^= order >> np.uint64(32)
        least = np.argpartition(order, SAMPLED - 1)[:SAMPLED] if len(order) > SAMPLED else np.arange(len(order))
        parts = labelled[np.sort(least)].tobytes()
        keys.append(int.from_bytes(blake2b(parts, digest_size=8, salt=bytes([i])).digest(), "big", signed=True))
    counts = np.bincount((labelled & np.uint64(HISTOGRAM - 1)).astype(np.int64), minlength=HISTOGRAM)
    return same, len(labelled), keys, zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes(), 1)


def most_unmatched(sizes: int | np.ndarray) -> int | np.ndarray:
    """Shingles, of ``sizes`` in both texts, that may stay unmatched at the least similarity."""
    return sizes * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9


def matched_in_order(a: list, b: list, band: int) -> int:
    """Longest common subsequence of ``a`` and ``b`` along alignments within ``band`` places.

    Bit i of ``row`` is 0 where matching one more item of ``a`` lengthens the
    subsequence, for the items within the band of the current item of ``b``.
    One step then takes a few operations on whole numbers of band width.
    """
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    width = 2 * band + 1
    full = (1 << width) - 1
    row, low, matched = full, 0, 0
    for j, item in enumerate(b):
        if j > band:
            matched += 1 - (row & 1)
            row = row >> 1 | 1 << width - 1
            low += 1
        hits = row & (places.get(item, 0) >> low)
        row = (row + hits | row - hits) & full
    return matched + width - row.bit_count()


def shingles_of(text: str) -> list[tuple]:
    words = text.encode().lower().split()
    return list(zip(*(words[i:] for i in range(SHINGLE)))) or [tuple(words)]


def is_near(a: str, b: str) -> bool:
    """Whether two texts with words reach the least similarity (see the module)."""
    x, y = shingles_of(a), shingles_of(b)
    sizes = len(x) + len(y)
    allowed = int(most_unmatched(sizes))
    if abs(len(x) - len(y)) > allowed:
        return False
    start = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    x, y = x[start:], y[start:]
    end = next((i for i, (p, q) in enumerate(zip(reversed(x), reversed(y))) if p != q),
               min(len(x), len(y)))
    x, y = x[:len(x) - end], y[:len(y) - end]
    return len(x) + len(y) - 2 * matched_in_order(x, y, allowed) <= allowed


def linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose texts are near duplicates."""
    def text(end: str) -> DataFrame:
        return documents.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))

    def verify():
        return lambda pair: is_near(pair["text_a"] or "", pair["text_b"] or "")

    return (pairs.join(text("b"), "b").join(text("a"), "a")
            .select("a", "b", python_column(verify, "boolean", F.struct("text_a", "text_b")).alias("near"))
            .where("near").select("a", "b")).checkpoint()


def across_groups(every: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Finds pairs of one bucket that may be near duplicates and lie in different groups.

    A task compares one chunk of the rows outside the bucket's largest group
    with one block of all its rows. The histograms' difference is a lower bound
    on the number of unmatched shingles; sums of ``COARSE`` bars give a quicker,
    lower one. Unless ``every`` pair is wanted, groups count as joined once a
    pair between them is found.
    """
    def find(keys: tuple, table: pa.Table) -> pa.Table:
        ids, group, size, chunk, block = (table.column(c).to_numpy() for c in
                                          ("node", "component", "size", "chunk", "block"))
        bars = np.frombuffer(b"".join(map(zlib.decompress, table.column("histogram").to_pylist())), dtype=np.uint8)
        bars = bars.reshape(len(ids), HISTOGRAM).astype(np.int16)
        coarse = bars.reshape(len(ids), -1, COARSE).sum(axis=2, dtype=np.int32)
        names, group = np.unique(group, return_inverse=True)
        compared, found = np.flatnonzero(block == keys[2].as_py()), []
        for i in np.flatnonzero(chunk == keys[1].as_py()):
            # Of two rows outside the largest group, the one of the smaller id looks for the other.
            others = compared[(group[compared] != group[i]) & ((chunk[compared] < 0) | (ids[compared] > ids[i]))]
            for width in (size, coarse, bars):
                unlike = np.abs(width[others] - width[i])
                unlike = unlike if unlike.ndim == 1 else unlike.sum(axis=1)
                others = others[unlike <= most_unmatched(size[others] + size[i])]
            if not every:
                joined, first = np.unique(group[others], return_index=True)
                others = others[first]
                group[np.isin(group, joined)] = group[i]
            found += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in others]
        return pa.table(dict(zip("ab", np.array(found, dtype=np.int64).reshape(-1, 2).T)))

    return find


def missing_pairs(histograms: DataFrame, entries: DataFrame, groups: DataFrame, every: bool) -> DataFrame:
    """Pairs of one bucket that are in different groups and may be near duplicates.

    Rows of a bucket's largest group are never compared with each other, so they
    are sent once for each chunk of the others, of which there are mostly few.
    """
    placed = (entries.join(groups, "node", "left")
              .select("node", "bucket", F.coalesce("component", "node").alias("component"))).checkpoint()
    mixed = (placed.groupBy("bucket", "component").count().groupBy("bucket")
             .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                  F.sum("count").alias("rows"), F.max("count").alias("most")).where("most < rows")
             .select("bucket", "largest", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"),
                     F.ceil((F.col("rows") - F.col("most")) / BLOCK_ROWS).cast("int").alias("chunks"))).checkpoint()
    spread = F.xxhash64("node")
    chunk = F.when(F.col("component") == F.col("largest"), -1).otherwise(F.pmod(spread, "chunks")).cast("int")

    def tasks(count: str, chunk_of: Callable[[Column], Column], block_of: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1),
                           lambda k: F.struct(chunk_of(k).alias("c"), block_of(k).alias("b")))

    looking = tasks("blocks", lambda k: F.col("chunk"), lambda k: k)
    found = tasks("chunks", lambda k: k, lambda k: F.col("block"))
    rows = (placed.join(mixed, "bucket").withColumns({"chunk": chunk, "block": F.pmod(spread, "blocks").cast("int")})
            .withColumn("task", F.explode(F.when(F.col("chunk") < 0, found).otherwise(F.array_union(looking, found))))
            .join(histograms, "node")
            .select("bucket", "task.c", "task.b", "node", "component", "size", "chunk", "block", "histogram"))
    return rows.groupBy("bucket", "c", "b").applyInArrow(across_groups(every), "a bigint, b bigint").distinct().checkpoint()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id of its group, for every row.

    Texts with the same words (A-Z in either case) are in one group whatever
    their number; other texts are linked at the least similarity. Null and empty
    texts, having nothing to compare, are groups of their own, and so are rows
    without an id (``group_id`` null). Rows that share an id are one document.
    """
    documents = documents.select("doc_id", "text")
    sketched = documents.select("doc_id", text_column(lambda: sketch, SKETCH).alias("s"))
    sketched = sketched.select("doc_id", "s.*").checkpoint()
    texts = (sketched.where("size > 0 and doc_id is not null").groupBy("same")
             .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in
                                                   ("size", "sketches", "histogram")))).checkpoint()
    entries = texts.select("node", F.explode("sketches").alias("bucket"))
    buckets = (entries.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last"))
               .where("a < last").select("bucket", "a")).checkpoint()
    # Only what shares a bucket is ever compared; all other texts move no further than here.
    entries = entries.join(buckets, "bucket").select("node", "bucket", "a").checkpoint()
    nodes = entries.select("node").distinct().checkpoint()
    texts_compared = documents.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi").checkpoint()
    histograms = texts.select("node", "size", "histogram").join(nodes, "node", "left_semi").checkpoint()
    closest = F.max_by("a", F.struct("count", -F.col("a")))
    pairs = (entries.where("a < node").groupBy("node", "a").count().groupBy("node").agg(closest.alias("a"))
             .select("a", F.col("node").alias("b")))
    links = linked(pairs, texts_compared)
    groups = components(links)
    for every in (False, True):
        missing = missing_pairs(histograms, entries, groups, every)
        new = None if missing.isEmpty() else linked(missing, texts_compared)
        if new is not None and not new.isEmpty():
            links = links.union(new)
            groups = components(links)
    return (sketched.select("doc_id", "same")
            .join(texts.select("same", "node"), "same", "left").join(groups, "node", "left")
            .select("doc_id", F.coalesce("component", "node", "doc_id").alias("group_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one of the smallest id, with its own columns.

    Documents without an id or without words all stay. Of rows that share an id
    one stays, the least of them.
    """
    groups = near_duplicate_groups(documents).checkpoint()
    gone = groups.where("doc_id != group_id").select("doc_id").distinct()
    left = documents.join(gone, "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = repeated.select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left.select(*documents.columns)
    one = (left.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
           .agg(F.min(F.struct(*documents.columns)).alias("row")).select("row.*"))
    return left.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(one)
