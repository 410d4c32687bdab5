"""Exact search for the highest inner products, with score bounds (MaxScore).

Vectors are read as sparse-retrieval documents: a dimension is a term, and its
postings are the vectors' whole numbers there.  The largest and smallest posting
bound what a term can add to a query's score.  Terms whose bounds together stay
below the score to beat are not essential: only the postings of the others are
traversed, and the rest are looked up for the vectors that can still compete.

Each shard of candidates is searched for each block of queries, and the shards'
best are merged.  Vectors that are null or hold null or non-finite components
take no part; shorter vectors count as 0 in the dimensions that they lack.
Ties go to the smaller id.  Repeated ids are all candidates, but never for
queries with their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import best, block_arrays, blocks, finite, result

CHUNK = 2048


def top_scores(query_id: int, query: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a shard; ``postings`` has a row for each dimension."""
    found_ids, found = np.zeros(0, "int64"), np.zeros(0)
    for at in range(0, len(ids), CHUNK):
        part, own = postings[:, at : at + CHUNK], ids[at : at + CHUNK]
        bounds = np.maximum(query * part.max(1), query * part.min(1))
        order = np.argsort(bounds)
        to_beat = found[-1] if len(found) == k else -np.inf
        reach = np.cumsum(bounds[order])
        split = int(np.count_nonzero(np.maximum.accumulate(reach) < to_beat))
        essential, others = order[split:], order[:split]
        scores = query[essential] @ part[essential]
        rest = reach[split - 1] if split else 0.0
        alive = np.flatnonzero((scores + rest >= to_beat) & (own != query_id))
        for term in others[::-1]:
            scores[alive] += query[term] * part[term, alive]
            rest -= bounds[term]
            alive = alive[scores[alive] + rest >= to_beat]
        pool_ids, pool = np.concatenate([found_ids, own[alive]]), np.concatenate([found, scores[alive]])
        first = best(pool_ids, -pool, k)
        found_ids, found = pool_ids[first], pool[first]
    return found_ids, found


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, shard_rows: int = 16_384, query_rows: int = 1024) -> DataFrame:
    """The ``k`` best of all other vectors for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as floor(``scale`` * x).
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = vectors.filter(finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), whole.alias("v"), is_query.alias("is_query"))
    size = whole.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("width"), F.count_if("is_query").alias("queries")).first()
    width, shards, groups = size["width"] or 1, size["rows"] // shard_rows + 1, size["queries"] // query_rows + 1
    whole = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), width - F.size("v"))))
    hashed = F.xxhash64("id", "v")
    stored = blocks(whole.withColumn("shard", F.pmod(hashed, F.lit(shards))), ["shard"], "stored")
    # The queries, far fewer than the vectors, are copied to every shard; both sides meet in blocks of bounded size.
    queries = whole.filter("is_query").withColumn("group", F.pmod(hashed, F.lit(groups)))
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    queries = blocks(queries, ["shard", "group"], "queries")
    met = stored.join(queries.hint("shuffle_hash"), "shard").select("stored", "queries")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(batch.column("stored"), batch.column("queries"), strict=True):
                ids, matrix = block_arrays(stored)
                postings, rows = np.ascontiguousarray(matrix.T), []
                for query_id, query in zip(*block_arrays(asked), strict=True):
                    near, scores = top_scores(query_id, query, ids, postings, k)
                    rows.append((np.full(len(near), query_id), near, scores.astype("int64")))
                yield result(rows, ["query_id", "vec_id", "score"], pa.int64())

    found = met.mapInArrow(look, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
