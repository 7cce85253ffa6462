"""Near-duplicate vectors: all pairs of a least cosine, by tiles in PCA order.

Vectors are scaled to length one and turned so that their first dimensions hold
most of the variance. Two tiles of vectors are compared over the leading
dimensions first. What the remaining ones can add to a cosine is at most the
product of both vectors' lengths in them, so most pairs are settled there, and
only rows that can still reach the least cosine are compared in full.

Tiles are cells of a tree that halves the leading dimensions in turn. Cells
that lie further apart than the least cosine allows are never compared. Equal
vectors are compared once, and a pair of tiles returns counts and one link per
vector to its group there, never the pairs, so that a group of any size stays
cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StructField, StructType

from clickcart.llm.graph import components

LEAST_COSINE = 0.9
TILE_ROWS = 2_048
# The tree is grown on about this many vectors, and has at most this many cells.
SAMPLE_ROWS = 20_000
MOST_CELLS = 4_096
TREE_DIMENSIONS = 8
# Cosines this close to the least one are computed again from the given vectors.
ROUNDING = 1e-9
# Slack of bounds worked out in single precision.
SINGLE_ROUNDING = 1e-4


def rows_of(vectors: pa.Array) -> np.ndarray:
    """An Arrow array of vectors of one length as a matrix."""
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled by their largest entry first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns, from the most to the least variance of unit vectors."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, ::-1]


def grow_cells(turned: np.ndarray, cells: int) -> np.ndarray:
    """Thresholds of a full binary tree, node i having children 2i + 1 and 2i + 2."""
    thresholds = np.zeros(max(cells - 1, 0))
    places = [np.arange(len(turned))]
    dimensions = min(TREE_DIMENSIONS, turned.shape[1])
    for node in range(cells - 1):
        depth = (node + 1).bit_length() - 1
        own = turned[places[node], depth % dimensions]
        thresholds[node] = np.median(own) if len(own) else 0.0
        places += [places[node][own < thresholds[node]], places[node][own >= thresholds[node]]]
    return thresholds


def cell_of(turned: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    node = np.zeros(len(turned), dtype=np.int64)
    dimensions = min(TREE_DIMENSIONS, turned.shape[1])
    for depth in range((len(thresholds) + 1).bit_length() - 1):
        node = 2 * node + 1 + (turned[np.arange(len(turned)), depth % dimensions] >= thresholds[node])
    return node - len(thresholds)


def leading_dimensions(turned: np.ndarray, least: float) -> int:
    """Dimensions after which the others hold, on average, at most half of the least cosine."""
    left = 1 - np.cumsum(np.square(turned).mean(axis=0))
    return int(np.argmax(left <= least / 2 + ROUNDING)) + 1


def close_pairs(a: np.ndarray, b: np.ndarray, raw_a: np.ndarray, raw_b: np.ndarray,
                least: float, lead: int) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (turned unit vectors) reach the least cosine.

    ``raw_a`` and ``raw_b`` are the same vectors as given. The length in the
    dimensions after ``lead`` is put beside the leading ones, so that a product
    of two such rows is the most that their cosine can be.
    """
    def bounded(rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.square(rows[:, lead:]).sum(axis=1, keepdims=True))
        return np.hstack([rows[:, :lead], rest]).astype(np.float32)

    result = np.zeros((len(a), len(b)), dtype=bool)
    can = bounded(a) @ bounded(b).T >= least - SINGLE_ROUNDING
    rows, columns = np.flatnonzero(can.any(axis=1)), np.flatnonzero(can.any(axis=0))
    if not len(rows):
        return result
    cosine = a[rows] @ b[columns].T
    hit = cosine >= least + ROUNDING
    for i, j in zip(*np.nonzero((cosine >= least - ROUNDING) & ~hit)):
        x, y = raw_a[rows[i]], raw_b[columns[j]]
        hit[i, j] = (x @ y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= least
    result[np.ix_(rows, columns)] = hit
    return result


def least_reachable(hit: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of ``hit``, the smallest id reachable by its links."""
    top = np.iinfo(np.int64).max
    label_a, label_b = ids_a.copy(), ids_b.copy()
    while True:
        new_b = np.minimum(label_b, np.where(hit, label_a[:, None], top).min(axis=0, initial=top))
        new_a = np.minimum(label_a, np.where(hit, new_b[None, :], top).min(axis=1, initial=top))
        if (new_a == label_a).all() and (new_b == label_b).all():
            return label_a, label_b
        label_a, label_b = new_a, new_b


def compared(ids_a: np.ndarray, copies_a: np.ndarray, raw_a: np.ndarray, ids_b: np.ndarray,
             copies_b: np.ndarray, raw_b: np.ndarray, axes: np.ndarray, least: float,
             lead: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, root) for the vectors of two tiles that have links between them.

    ``links`` counts linked vectors with their copies. With ``same``, both tiles
    are one, and a vector's link to itself is left out.
    """
    hit = close_pairs(unit(raw_a) @ axes, unit(raw_b) @ axes, raw_a, raw_b, least, lead)
    if same:
        np.fill_diagonal(hit, False)
    if not hit.any():
        return ids_a[:0], copies_a[:0], ids_a[:0]
    root_a, root_b = least_reachable(hit, ids_a, ids_b)
    links_a, links_b = hit @ copies_b, copies_a @ hit
    if same:
        ids, links, root = ids_a, links_a, np.minimum(root_a, root_b)
    else:
        ids, links, root = (np.concatenate(x) for x in ((ids_a, ids_b), (links_a, links_b), (root_a, root_b)))
    has = links > 0
    return ids[has], links[has], root[has]


def near_vector_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of vectors.

    ``n_links`` is the number of other rows at a cosine of at least ``least``,
    and ``component_id`` the smallest id reachable by such links. Vectors that
    are null, empty or zero, or hold null or non-finite numbers, link with
    nothing, and neither do vectors of different lengths or rows without an id.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("embedding").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = (vectors.where(usable).groupBy("vector")
                .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))).checkpoint()
    found = None
    for row in distinct.groupBy(F.size("vector").alias("width")).count().collect():
        own = linked_tiles(distinct.where(F.size("vector") == row.width), row["count"], least)
        found = own if found is None else found.union(own)
    if found is None:
        found = spark.createDataFrame([], "node bigint, links bigint, root bigint")
    found = found.checkpoint()
    groups = components(found.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id"))).checkpoint()
    return (vectors.withColumn("vector", F.when(usable, F.col("vector"))).join(named, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def linked_tiles(distinct: DataFrame, rows: int, least: float) -> DataFrame:
    """(node, links, root) from every pair of tiles of vectors that have one length."""
    share = min(1.0, SAMPLE_ROWS / rows)
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) <= int(share * 1_000_003))
    collected = sample.select("vector").toArrow().column("vector").combine_chunks()
    known = unit(rows_of(collected)) if len(collected) else None
    if known is None:  # no vector of a small table was picked
        known = unit(np.array([distinct.first().vector]))
    # Vectors travel in the precision they came in; all sums are in double precision.
    kind = np.float32 if distinct.schema["vector"].dataType.elementType == FloatType() else np.float64
    axes = principal_axes(known)
    lead = leading_dimensions(known @ axes, least)
    cells = min(MOST_CELLS, 1 << max(0, (rows - 1) // TILE_ROWS).bit_length())
    thresholds = grow_cells(known @ axes, cells)
    tile_schema = ("cell bigint, tile bigint, nodes array<bigint>, copies array<bigint>, "
                   "vectors binary, low array<double>, high array<double>")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = rows_of(batch.column("vector"))
                cell = cell_of(unit(own) @ axes, thresholds)
                yield batch.append_column("cell", pa.array(cell))

    def pack(keys: tuple, table: pa.Table) -> pa.Table:
        own = rows_of(table.column("vector").combine_chunks())
        lead = (unit(own) @ axes)[:, :TREE_DIMENSIONS]
        return pa.table({"cell": [keys[0].as_py()], "tile": [table.column("node")[0].as_py()],
                         "nodes": [table.column("node").to_numpy()],
                         "copies": [table.column("copies").to_numpy()], "vectors": [own.astype(kind).tobytes()],
                         "low": [lead.min(axis=0)], "high": [lead.max(axis=0)]})

    placed = distinct.mapInArrow(place, StructType([*distinct.schema, StructField("cell", LongType())])).checkpoint()
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = (placed.join(F.broadcast(parts), "cell")  # at most MOST_CELLS rows
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .groupBy("cell", "part").applyInArrow(pack, tile_schema)).checkpoint()

    boxes = (tiles.select("cell", F.posexplode(F.arrays_zip("low", "high")).alias("d", "box"))
             .groupBy("cell", "d").agg(F.min("box.low"), F.max("box.high")).orderBy("cell", "d").collect())
    names = sorted({b.cell for b in boxes})
    low, high = (np.array([b[k] for b in boxes]).reshape(len(names), -1) for k in (2, 3))
    reach = 2 - 2 * least + ROUNDING
    close = [(names[i], names[j]) for i in range(len(names)) for j in
             (i + np.flatnonzero(np.square(np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:])))
                                 .sum(axis=1) <= reach)).tolist()]
    pairs = tiles.sparkSession.createDataFrame(close, "cell bigint, other bigint")
    left, right = tiles.drop("low", "high"), tiles.select(
        F.col("cell").alias("other"), *(F.col(c).alias(f"{c}_b") for c in ("tile", "nodes", "copies", "vectors")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def side(end: str) -> tuple[np.ndarray, ...]:
                    ids, copies = (batch.column(c + end)[i].values.to_numpy() for c in ("nodes", "copies"))
                    flat = np.frombuffer(batch.column("vectors" + end)[i].as_buffer(), dtype=kind)
                    return ids, copies, flat.astype(float).reshape(len(ids), -1)

                same = batch.column("tile")[i] == batch.column("tile_b")[i]
                node, links, root = compared(*side(""), *side("_b"), axes, least, lead, same)
                yield pa.RecordBatch.from_pydict({"node": node, "links": links, "root": root})

    joined = left.join(pairs, "cell").join(right, "other").where("cell != other or tile <= tile_b")
    return joined.mapInArrow(compare, "node bigint, links bigint, root bigint")
