"""Approximate nearest neighbours with balanced posting lists.

Centroids come from a bounded sample that is halved again and again, so lists
are of like size.  A graph that links near centroids is held in memory and
searched best first.  Every vector is stored in the list of its nearest
centroid and also in those of others nearly as near, so neighbours across a
boundary are found.  A query reads the lists whose centroids are within a ratio
of the nearest one's distance, and distances are then exact.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do those whose length isn't the usual one.  Ties go to the smaller id.
Lists that many equal vectors share are split into parts that are searched
apart, so no task holds more than a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import bounded_sample, staged
from shoplens.llm.vectors import best, block_arrays, blocks, finite, result


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` groups of like size, from halving by two centres again and again."""
    chance, groups = np.random.default_rng(0), [points]
    while len(groups) < lists:
        groups.sort(key=len)
        group = groups.pop()
        if len(group) < 2:
            groups.append(group)
            break
        a, b = group[chance.choice(len(group), 2, replace=False)]
        for _ in range(5):
            lean = ((group - a) ** 2).sum(1) - ((group - b) ** 2).sum(1)
            order = np.argsort(lean, kind="stable")
            a, b = group[order[: len(group) // 2]].mean(0), group[order[len(group) // 2 :]].mean(0)
        groups += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
    return np.unique([g.mean(0) for g in groups], axis=0)


class ListGraph(NamedTuple):
    """Centroids, and for each the ones it is linked to: its nearest and some far ones."""

    centroids: np.ndarray
    links: np.ndarray


def linked(centroids: np.ndarray, near: int = 24, far: int = 8) -> ListGraph:
    """A graph in which near centroids lead to one another, and far links keep any part from being cut off."""
    square, links = (centroids**2).sum(1), []
    near = min(near, len(centroids))
    for at in range(0, len(centroids), 1000):
        gaps = square - 2 * centroids[at : at + 1000] @ centroids.T
        links.append(np.argpartition(gaps, near - 1, 1)[:, :near])
    chance = np.random.default_rng(0)
    return ListGraph(centroids, np.hstack([np.concatenate(links), chance.integers(0, len(centroids), (len(centroids), far))]))


def near_lists(point: np.ndarray, graph: ListGraph, ratio: float, width: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Lists whose centroids the search finds within ``ratio`` of the nearest one's distance, with their distances.

    Best first: the links of the ``width`` nearest centroids so far, and of all within the ratio, are followed until they lead to none that is new.
    """
    gaps, followed = np.full(len(graph.centroids), np.inf), np.zeros(len(graph.centroids), bool)
    new = np.arange(0, len(gaps), len(gaps) // 16 + 1)
    while len(new):
        apart = ((graph.centroids[new] - point) ** 2).sum(1)
        # Centroids of equal vectors differ by rounding only; all of them are at distance 0.
        gaps[new] = np.sqrt(np.where(apart < 1e-12 * (point @ point), 0, apart))
        widest = np.partition(gaps, width - 1)[width - 1] if width < len(gaps) else np.inf
        ahead = np.flatnonzero((gaps <= max(ratio * gaps.min(), widest)) & ~followed & (gaps < np.inf))
        followed[ahead] = True
        new = np.unique(graph.links[ahead])
        new = new[gaps[new] == np.inf]
    found = np.flatnonzero(gaps <= ratio * gaps.min())
    return found, gaps[found]


def choose_lists(vectors: DataFrame, graph: ListGraph, ratio: float, most: int | None = None) -> DataFrame:
    """``vectors`` (``id``, ``v``) once for each list, or each of the ``most`` nearest, within ``ratio`` of the nearest one's distance."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, chosen = batch.slice(at, 200), []
                for point in part.column("v").flatten().to_numpy().reshape(part.num_rows, -1):
                    lists, gaps = near_lists(point, graph, ratio)
                    chosen.append(lists[np.argsort(gaps, kind="stable")[:most]])
                taken = part.take(pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate(chosen))], ["id", "v", "list"])

    return vectors.select("id", "v").mapInArrow(choose, "id long, v array<double>, list long")


def nearest_rows(rows: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest for each query among ``rows`` (query ids, ids, distances), each id once."""
    query_ids, ids, gaps = map(np.concatenate, zip(*rows, strict=True))
    order = np.lexsort((ids, gaps, query_ids))
    query_ids, ids, gaps = query_ids[order], ids[order], gaps[order]
    new = np.append(True, (np.diff(query_ids) != 0) | (np.diff(ids) != 0))
    query_ids, ids, gaps = query_ids[new], ids[new], gaps[new]
    first = np.arange(len(ids)) - np.searchsorted(query_ids, query_ids) < k
    return query_ids[first], ids[first], gaps[first]


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    sample_rows: int = 20_000,
    list_rows: int = 256,
    most_lists: int = 2048,
    replicate_within: float = 1.05,
    read_within: float = 1.25,
    part_rows: int = 4096,
    group_queries: int = 1000,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).

    ``vectors`` has ``vec_id`` and ``embedding``.  Centroids are fitted on about ``sample_rows`` vectors.
    """
    real = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.filter(real).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("is_query"))
    widths = valid.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("count"), F.count_if("is_query").alias("queries")).orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return valid.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    valid = valid.filter(F.size("v") == widths[0]["width"])
    sample = np.array([r["v"] for r in bounded_sample(valid.select("id", "v"), "id", sample_rows).collect()])
    graph = linked(balanced_centroids(sample, min(most_lists, widths[0]["count"] // list_rows + 1, len(sample) // 8 + 1)))

    stored = staged(choose_lists(valid, graph, replicate_within, 4), "neighbours")
    parts = stored.groupBy("list").count().select("list", F.ceil(F.col("count") / part_rows).alias("parts"))
    # One number for each list, of which there are at most ``most_lists``.
    parts = F.broadcast(parts)
    stored = stored.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    asked = choose_lists(valid.filter("is_query"), graph, read_within).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asked = blocks(asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(widths[0]["queries"] // group_queries + 1))), ["list", "part", "group"], "queries")
    met = blocks(stored, ["list", "part"], "stored").join(asked, ["list", "part"]).select("stored", "queries")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for stored, asked in zip(batch.column("stored"), batch.column("queries"), strict=True):
                (ids, matrix), (query_ids, queries) = block_arrays(stored), block_arrays(asked)
                both = (queries**2).sum(1)[:, None] + (matrix**2).sum(1)
                # Up to rounding; only those that may be among the nearest are then measured exactly.
                rough = np.where(ids == query_ids[:, None], np.inf, both - 2 * queries @ matrix.T)
                last = min(k, len(ids)) - 1
                able = rough <= np.partition(rough, last, 1)[:, last, None] + 1e-12 * both
                for query_id, query, chosen in zip(query_ids, queries, able, strict=True):
                    chosen = np.flatnonzero(chosen & (ids != query_id))
                    gaps = np.sqrt(((matrix[chosen] - query) ** 2).sum(1))
                    near = best(ids[chosen], gaps, k)
                    near = near[np.isfinite(gaps[near])]
                    rows.append((np.full(len(near), query_id), ids[chosen][near], gaps[near]))
            if rows:
                yield result([nearest_rows(rows, k)], ["query_id", "vec_id", "score"], pa.float64())

    found = met.mapInArrow(look, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
