"""Vector queries against brute force, over a small table that the tests make up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, part_codes, queries

ROWS = "vec_id long, embedding array<float>, label int, id string, v string"


def made_up_vectors(count: int, seed: int) -> list[tuple]:
    """Loose clusters, ties, repeated rows and rows that can't take part; columns of clashing names come along."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(12, 16))
    rows = [(i, (0.2 * (centres[i % 12] + 0.5 * chance.normal(size=16))).tolist(), int(chance.integers(0, 4)), "x", "y") for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i + 1][2], None, None) for i in range(40)] + rows[95:105] * 3
    rows += [(9000, None, 1, "", ""), (9100, rows[0][1], None, "", ""), (9200, [*rows[0][1][:15], None], 1, "", ""), (9300, [float("nan")] * 16, 2, "", "")]
    return rows


def whole(rows: list[tuple], scale: int, needs_label: bool) -> list[tuple[int, list[int], int]]:
    real = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return [(i, [int(np.floor(float(np.float32(x)) * scale)) for x in v], label) for i, v, label, *_ in rows if real(v) and (label is not None or not needs_label)]


@pytest.fixture(scope="module", params=[(0, 1), (90, 2), (900, 3)])
def table(request, spark, tmp_path_factory):
    count, seed = request.param
    rows = made_up_vectors(count, seed) if count > 100 else made_up_vectors(110, seed)[:count]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, ROWS).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


def test_hard_negatives_equal_brute_force(spark, table):
    folder, rows = table
    rows = [(i, np.array(v), (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in whole(rows, 256, True)]
    expected = []
    for anchor_id, anchor, label in {i: (i, v, label) for i, v, label in rows if i % 100 == 0}.values():
        scored = sorted((-int(anchor @ v), i, other) for i, v, other in rows if i != anchor_id)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            able = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            expected += [(anchor_id, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(able[:10], 1)]
    found = queries.mined_negatives(spark, folder)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_meet_over_many_shards(spark):
    vectors = spark.createDataFrame(made_up_vectors(600, 4), ROWS)
    few, many = (hard_negatives.mine(vectors, F.col("vec_id") % 9 == 0, shard_rows=n, anchor_rows=m) for n, m in [(10_000, 10_000), (50, 7)])
    assert sorted(few.collect()) == sorted(many.collect())


@pytest.mark.parametrize("size", [3, 300, 10**6, 10**8])
def test_packed_products_are_exact(size):
    """Also where a sum no longer fits a double."""
    chance = np.random.default_rng(size)
    candidates, anchors = (chance.integers(-size, size, (n, 33), endpoint=True) for n in (101, 7))
    packed = hard_negatives.PackedCandidates(candidates, size)
    assert (packed.fields > 1) == (size != 10**6)
    assert np.array_equal(packed.scores(anchors), anchors @ candidates.T)


def test_part_codes_equal_brute_force(spark, table):
    folder, rows = table
    rows = sorted(whole(rows, 1024, False), key=lambda r: r[:2])
    found = queries.vector_codes(spark, folder)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    if not rows:
        assert found.count() == 0
        return
    parts = np.array([v for _, v, _ in rows]).reshape(len(rows), 4, -1)
    books = parts[:256].copy()
    for turn in range(5):
        apart = ((parts[:, None] - books) ** 2).sum(3)
        nearest = apart.argmin(1)
        if turn < 4:
            for part in range(4):
                for entry in set(nearest[:, part]):
                    own = parts[nearest[:, part] == entry, part]
                    books[entry, part] = own.sum(0) // len(own)
    errors, by_label = apart.min(1).sum(1), {}
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    expected = [(i, bytes(n.tolist()).hex(), int(e), by_label[label], digest) for (i, _, label), n, e in zip(rows, nearest, errors, strict=True)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_balls_hold_their_points_and_pass_on_few_entries():
    """On clustered points, whole balls go to one entry without a look at their points."""
    chance = np.random.default_rng(0)
    centres = chance.integers(-1000, 1000, (20, 4))
    points = centres[chance.integers(0, 20, 4000)] + chance.integers(-9, 9, (4000, 4))
    tree = part_codes.metric_tree(points)
    assert sorted(tree.rows) == list(range(4000)) and np.array_equal(points[tree.rows], tree.points)
    for a, b, total, radius in zip(tree.start, tree.end, tree.sums, tree.radius, strict=True):
        assert np.array_equal(tree.points[a:b].sum(0), total)
        assert part_codes.distances(tree.points[a:b], total / (b - a)).max() <= radius + 1e-9
    found = list(part_codes.owned_balls(tree, centres))
    assert sum(b - a for a, b, _, _ in found) == 4000
    assert sum(b - a for a, b, _, cached in found if cached is not None) > 3000
