"""Vectors as short codes: one byte for each of a few parts, with exact codebooks.

Every part position has a codebook, fitted by k-means in whole numbers, so codes
don't depend on how the rows are spread over tasks.  Vectors are kept in blocks
with a metric tree for each part, built middle-out (the anchors hierarchy):
anchors share out the points, and the balls around them are joined pair by pair.
A ball caches the count and sum of its points.  In each pass, balls inherit the
list of codebook entries that may own any of their points.  Where a single one is
left, the ball is wholly owned, and its cached sum is all that the pass needs.

Vectors that are null or hold null or non-finite components are left out.
Shorter vectors count as 0 in the dimensions that they lack.  Of equally near
entries, the one of lowest index is taken.  Repeated rows count each.  With fewer
rows than entries, codebooks are that much shorter.  An empty table gives an
empty result, and other columns are ignored.  Whole components of 2 ** 26 or more
in size are an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import staged
from shoplens.llm.vectors import finite

LEAF = 48
LARGEST = 1 << 26


class Tree(NamedTuple):
    """Balls in depth-first order, each a stretch of ``points``; a ball's first half follows it directly."""

    points: np.ndarray
    rows: np.ndarray  # which row of the block each point is
    start: np.ndarray
    end: np.ndarray
    second: np.ndarray  # where a ball's second half is; 0 for a leaf
    radius: np.ndarray
    sums: np.ndarray


TYPES = Tree("int64", "int32", "int32", "int32", "int32", "float64", "int64")


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(-1))


def anchor_groups(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Places in ``points`` shared out among up to ``most`` anchors, each point to its nearest.

    The next anchor is the point farthest from its own one.  It takes over points of another
    anchor only if they lie beyond half the way between the two.
    """
    anchors, groups = [points[0]], [np.arange(len(points))]
    gaps = [distances(points, points[0])]
    while len(anchors) < most:
        widest = max(range(len(gaps)), key=lambda i: gaps[i].max())
        if gaps[widest].max() == 0:
            break
        new = points[groups[widest][gaps[widest].argmax()]]
        won, won_gaps = [], []
        for i, anchor in enumerate(anchors):
            able = np.flatnonzero(gaps[i] > distances(new, anchor) / 2)
            to_new = distances(points[groups[i][able]], new)
            nearer = to_new < gaps[i][able]
            won.append(groups[i][able[nearer]])
            won_gaps.append(to_new[nearer])
            groups[i], gaps[i] = np.delete(groups[i], able[nearer]), np.delete(gaps[i], able[nearer])
        anchors.append(new)
        groups.append(np.concatenate(won))
        gaps.append(np.concatenate(won_gaps))
    return groups


def joined_balls(points: np.ndarray, rows: np.ndarray) -> tuple:
    """``rows`` of ``points`` as nested pairs (size, first half, second half); a leaf is (size, rows)."""
    groups = anchor_groups(points[rows], int(len(rows) ** 0.5)) if len(rows) > LEAF else []
    if len(groups) < 2:  # few points, or equal ones
        return len(rows), rows
    balls = [joined_balls(points, rows[g]) for g in groups]
    centres = np.array([points[rows[g]].mean(0) for g in groups])
    radii = np.array([distances(points[rows[g]], c).max() for g, c in zip(groups, centres, strict=True)])
    while len(balls) > 1:  # the two that need the smallest ball around both
        needed = distances(centres[:, None], centres) + radii[:, None] + radii
        np.fill_diagonal(needed, np.inf)
        a, b = sorted(divmod(int(needed.argmin()), len(balls)))
        size = balls[a][0] + balls[b][0]
        centre = (centres[a] * balls[a][0] + centres[b] * balls[b][0]) / size
        radii[a] = (distances(centres[[a, b]], centre) + radii[[a, b]]).max()
        balls[a], centres[a] = (size, balls[a], balls[b]), centre
        del balls[b]
        centres, radii = np.delete(centres, b, 0), np.delete(radii, b)
    return balls[0]


def metric_tree(points: np.ndarray) -> Tree:
    rows, start, end, second = [], [], [], []
    ahead = [(joined_balls(points.astype("float64"), np.arange(len(points))), 0, None)]
    while ahead:
        (size, *halves), first, parent = ahead.pop()
        if parent is not None:
            second[parent] = len(start)
        if len(halves) == 1:
            rows.append(halves[0])
        else:
            ahead += [(halves[1], first + halves[0][0], len(start)), (halves[0], first, None)]
        start.append(first)
        end.append(first + size)
        second.append(0)
    rows = np.concatenate(rows)
    points = points[rows]
    before = np.concatenate([np.zeros((1, points.shape[1]), "int64"), points.cumsum(0)])
    sums = before[end] - before[start]
    radius = [distances(points[a:b], s / (b - a)).max() for a, b, s in zip(start, end, sums, strict=True)]
    return Tree(*(np.asarray(x, t) for x, t in zip((points, rows, start, end, second, radius, sums), TYPES, strict=True)))


def owned_balls(tree: Tree, book: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int, np.ndarray | None]]:
    """Stretches of points with the entry of ``book`` nearest to each: one entry and the cached sum, or an entry a point."""
    ahead = [(0, np.arange(len(book)))]
    while ahead:
        ball, able = ahead.pop()
        a, b, radius = tree.start[ball], tree.end[ball], tree.radius[ball]
        gaps = distances(book[able], tree.sums[ball] / (b - a))
        # An entry farther from the centre than the nearest by over twice the radius owns no point.
        able = able[gaps <= gaps.min() + 2 * radius + 1e-6 * (1 + gaps.max())]
        if len(able) == 1:
            yield a, b, able[0], tree.sums[ball]
        elif tree.second[ball]:
            ahead += [(tree.second[ball], able), (ball + 1, able)]
        else:
            apart = ((tree.points[a:b, None] - book[able]) ** 2).sum(2)
            yield a, b, able[apart.argmin(1)], None


def _with_trees(vectors: DataFrame, parts: int, block_rows: int) -> DataFrame:
    """Blocks of rows (``id``, ``label``) with a tree for each part of their vectors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                block = batch.slice(at, block_rows)
                matrix = block.column("v").flatten().to_numpy().reshape(block.num_rows, parts, -1)
                if np.abs(matrix).max(initial=0) >= LARGEST:
                    raise ValueError(f"components of {LARGEST} or more, after scaling, can't be coded")
                trees = [[x.tobytes() for x in metric_tree(matrix[:, p])] for p in range(parts)]
                rows = pa.StructArray.from_arrays([block.column("id"), block.column("label")], ["id", "label"])
                yield pa.RecordBatch.from_arrays([pa.array([rows.to_pylist()], pa.list_(rows.type)), pa.array([trees], pa.list_(pa.list_(pa.binary())))], ["rows", "trees"])

    return vectors.select("id", "label", "v").mapInArrow(build, "rows array<struct<id: long, label: long>>, trees array<array<binary>>")


def _trees(blocks: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Scalar, list[Tree]]]:
    for rows, trees in zip(blocks.column("rows"), blocks.column("trees"), strict=True):
        arrays = [Tree(*map(np.frombuffer, tree, TYPES)) for tree in trees.as_py()]
        yield rows, [t._replace(points=t.points.reshape(-1, dims), sums=t.sums.reshape(-1, dims)) for t in arrays]


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry moved to the floored mean of the parts nearest to it; unused entries stay."""
    parts, entries, dims = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, "int64"), np.zeros(books.shape[:2], "int64")
        for batch in batches:
            for _, trees in _trees(batch, dims):
                for part, tree in enumerate(trees):
                    for a, b, entry, cached in owned_balls(tree, books[part]):
                        np.add.at(sums[part], entry, tree.points[a:b] if cached is None else cached)
                        np.add.at(counts[part], entry, 1 if cached is None else b - a)
        part, entry = np.nonzero(counts)
        lists = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "count", "sums"])

    totals = blocks.mapInArrow(total, "part long, entry long, count long, sums array<long>").groupBy("part", "entry")
    # One row for each entry of the codebooks.
    rows = totals.agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dims)]).alias("sums")).collect()
    books = books.copy()
    for row in rows:
        books[row["part"], row["entry"]] = np.array(row["sums"]) // row["count"]
    return books


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """Each row's code, two hex digits a part, and its squared distance from what the code stands for."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in _trees(batch, books.shape[2]):
                entries, errors = np.zeros((len(rows), len(trees)), "uint8"), np.zeros(len(rows), "int64")
                for part, tree in enumerate(trees):
                    for a, b, entry, _ in owned_balls(tree, books[part]):
                        entries[tree.rows[a:b], part] = entry
                        errors[tree.rows[a:b]] += ((tree.points[a:b] - books[part][entry]) ** 2).sum(1)
                codes = [x.tobytes().hex() for x in entries]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(codes), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(code, "vec_id long, label long, code string, error long")


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, block_rows: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` and the codebooks, an array by part, entry and position within the part.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a component x counts as
    floor(``scale`` * x).  Codebooks start as the parts of the ``entries`` smallest ids
    (at most 256) and are refined ``rounds`` times.  Codes come with ``vec_id``, ``label``
    and ``error``, the squared distance between a vector and its code's entries.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = vectors.filter(finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("v"))
    dims = -(-(valid.agg(F.max(F.size("v"))).first()[0] or 1) // parts)
    valid = valid.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), dims * parts - F.size("v"))))
    first = [r["v"] for r in valid.orderBy("id", "v").limit(entries).collect()]
    books = np.array(first, "int64").reshape(len(first), parts, dims).transpose(1, 0, 2)
    blocks = staged(_with_trees(valid, parts, block_rows), "codes-trees")
    for _ in range(rounds):
        books = _refined(blocks, books)
    return _coded(blocks, books), books
