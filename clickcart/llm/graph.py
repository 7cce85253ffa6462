"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task joins at once, 16 MB of ids.
LINKS_PER_TASK = 1_000_000


def least_of_group(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links (a, b), and for each the smallest node reachable from it."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    labels = np.arange(len(nodes))
    while True:
        least, known = np.minimum(labels[a], labels[b]), labels.copy()
        for ends in (a, b, labels[a], labels[b]):  # the nodes that the old labels name follow too
            np.minimum.at(labels, ends, least)
        labels = labels[labels]
        if (labels == known).all():
            return nodes, nodes[labels]


def join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) within the links of one task."""
    links = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in least_of_group(*map(np.concatenate, zip(*links)))],
                                         ["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, from links (a, b).

    Each task first joins the links that it holds, which leaves one link per
    node. Where these came from several tasks, every node then takes the least
    label among its own, its neighbours' and that of the node its label names,
    until no label changes; the last step makes long chains short. Each round
    ends in a checkpoint, which also lets Spark split the joins of a node with
    very many links. Nodes without links have no row.
    """
    links = links.select("a", "b")
    tasks = -(-links.count() // LINKS_PER_TASK) or 1
    joined = links.coalesce(tasks).mapInArrow(join_links, "node bigint, component bigint").checkpoint()
    if tasks == 1:
        return joined
    ends = joined.select("node", F.col("component").alias("other"))
    ends = ends.union(ends.select("other", "node")).distinct().checkpoint()
    labels = (ends.groupBy("node").agg(F.min("other").alias("component"))
              .select("node", F.least("node", "component").alias("component"),
                      F.lit(True).alias("changed"))).checkpoint()
    while not labels.where("changed").isEmpty():
        named = labels.select(F.col("node").alias("other"), F.col("component").alias("offer"))
        nearest = ends.join(named, "other").groupBy("node").agg(F.min("offer").alias("near"))
        further = named.select(F.col("other").alias("component"), F.col("offer").alias("far"))
        least = F.least("component", "near", "far")
        labels = (labels.join(further, "component").join(nearest, "node")
                  .select("node", least.alias("component"),
                          (least != F.col("component")).alias("changed"))).checkpoint()
    return labels.select("node", "component")
