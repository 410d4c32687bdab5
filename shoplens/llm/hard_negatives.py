"""Hard negatives for contrastive training, scored by packed products.

A negative is hard if a row of another label scores nearly as high against an
anchor as a positive, a near row of the anchor's own label, does.

Scores are exact inner products of whole numbers.  Components of several
candidates are shifted to be at least 0 and written into separate fields of one
wide number.  One multiplication by an anchor's component then serves all of
them, and each sum stays within its field, from which it is read back.

Rows without a label, without a vector, or with a null or non-finite component
take no part.  Shorter vectors count as 0 in the dimensions that they lack.
Higher scores come first, ties by smaller id.  Repeated rows are candidates as
often as they occur, but never for an anchor with their id.  An id that several
rows share is one anchor, with the smallest of their labels and vectors.  An
empty table gives an empty result, and other columns are ignored.  Scores must
fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged
from shoplens.llm.vectors import best, finite

#: Whole numbers up to 2 ** 53 are exact in a double, so matrix products of doubles can carry the fields.
EXACT_BITS = 53


class PackedCandidates:
    """Candidates' vectors, packed for exact inner products with anchors of at most ``reach`` in any component."""

    def __init__(self, matrix: np.ndarray, reach: int):
        self.rows, self.reach, self.low = len(matrix), reach, int(matrix.min())
        shifted = matrix.astype("int64") - self.low
        # Anchors are shifted by ``reach``, so their components lie between 0 and twice that.
        self.field = int(matrix.shape[1] * 2 * reach * int(shifted.max())).bit_length() or 1
        fields = EXACT_BITS // self.field
        # Fields too wide for a double go into Python's whole numbers, which have no limit.
        self.kind, self.fields = ("float64", fields) if fields else (object, 4)
        padded = np.zeros((-(-self.rows // self.fields) * self.fields, matrix.shape[1]), self.kind)
        padded[: self.rows] = shifted
        shares = np.array([1 << (self.field * i) for i in range(self.fields)], self.kind)
        self.wide = np.einsum("nfd,f->dn", padded.reshape(-1, self.fields, matrix.shape[1]), shares) if fields else sum(padded[i :: self.fields].T * shares[i] for i in range(self.fields))
        self.sums = shifted.sum(1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each candidate."""
        shifted = anchors.astype("int64") + self.reach
        products = shifted.astype(self.kind) @ self.wide
        products = products.astype("int64") if self.kind != object else products
        fields = [(products >> (self.field * i)) & ((1 << self.field) - 1) for i in range(self.fields)]
        found = np.stack(fields, 2).reshape(len(anchors), -1)[:, : self.rows].astype("int64")
        return found - self.reach * self.sums + self.low * anchors.astype("int64").sum(1)[:, None]


def _matrix(rows: pa.StructArray) -> np.ndarray:
    return rows.field("v").flatten().to_numpy().reshape(len(rows), -1)


def _meetings(stored: DataFrame, asked: DataFrame, shards: int, anchor_rows: int) -> DataFrame:
    """One row for each shard and each group of anchors: ``anchors`` go to the shards, which stay where they are."""
    groups = asked.count() // anchor_rows + 1
    asked = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    asked = asked.groupBy("shard", "group").agg(F.collect_list(F.struct(*[c for c in asked.columns if c not in ("shard", "group")])).alias("anchors"))
    return stored.join(asked.hint("shuffle_hash"), "shard").select("stored", "anchors")


def _nearest_of_label(met: DataFrame, k: int, reach: int) -> DataFrame:
    """Each shard's ``k`` best rows of every anchor's own label."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(batch.column("stored"), batch.column("anchors"), strict=True):
                rows, anchors = stored.values, asked.values
                ids, labels = rows.field("id").to_numpy(), rows.field("label").to_numpy()
                found = [], [], []
                scores = PackedCandidates(_matrix(rows), reach).scores(_matrix(anchors))
                for anchor_id, label, own in zip(anchors.field("id").to_numpy(), anchors.field("label").to_numpy(), scores, strict=True):
                    able = np.flatnonzero((labels == label) & (ids != anchor_id))
                    able = able[best(ids[able], -own[able], k)]
                    for column, values in zip(found, (np.full(len(able), anchor_id), ids[able], own[able]), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["anchor_id", "positive_id", "positive_score"])

    return met.mapInArrow(look, "anchor_id long, positive_id long, positive_score long")


def _hardest_of_others(met: DataFrame, k: int, reach: int, least_percent: int, most_percent: int) -> DataFrame:
    """Each shard's ``k`` best rows of other labels whose scores lie within the given shares of each positive's."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(batch.column("stored"), batch.column("anchors"), strict=True):
                rows, anchors = stored.values, asked.values
                ids, labels = rows.field("id").to_numpy(), rows.field("label").to_numpy()
                found = [np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros(0, "int64")]
                scores = PackedCandidates(_matrix(rows), reach).scores(_matrix(anchors))
                for anchor_id, label, positives, own in zip(anchors.field("id").to_numpy(), anchors.field("label").to_numpy(), anchors.field("positives"), scores, strict=True):
                    others = np.flatnonzero(labels != label)
                    for place, positive in enumerate(positives.values.field("positive_score").to_pylist(), 1):
                        able = others[(100 * own[others] >= least_percent * positive) & (100 * own[others] <= most_percent * positive)]
                        able = able[best(ids[able], -own[able], k)]
                        for column, values in zip(found, (np.full(len(able), anchor_id), np.full(len(able), place), ids[able], own[able]), strict=True):
                            column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["anchor_id", "place", "negative_id", "negative_score"])

    return met.mapInArrow(look, "anchor_id long, place long, negative_id long, negative_score long")


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    shard_rows: int = 16_384,
    anchor_rows: int = 256,
) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives`` best rows.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a component x counts as
    floor(``scale`` * x).  A negative's score is between ``least_percent`` and
    ``most_percent`` of the positive's.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = vectors.filter(finite(F.col("embedding")) & F.col("label").isNotNull())
    valid = valid.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("v"), is_anchor.alias("is_anchor"))
    reach = F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))
    size = valid.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("width"), reach.alias("reach")).first()
    width, reach, shards = size["width"] or 1, size["reach"] or 1, size["rows"] // shard_rows + 1
    valid = valid.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))))

    # Of equal rows, no more than a list is long can ever be in it.
    copies = F.least(F.count("*"), F.lit(max(positives, negatives))).cast("int")
    stored = valid.groupBy("id", "label", "v").agg(copies.alias("copies")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    stored = stored.groupBy(F.pmod(F.xxhash64("id", "v", "copy"), F.lit(shards)).alias("shard")).agg(F.collect_list(F.struct("id", "label", "v")).alias("stored"))
    stored = staged(stored, "negatives-shards")
    anchors = valid.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")

    near = _nearest_of_label(_meetings(stored, anchors, shards, anchor_rows), positives, reach)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= positives)
    near = staged(near, "negatives-positives")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))

    found = _hardest_of_others(_meetings(stored, anchors.join(listed, "id"), shards, anchor_rows), negatives, reach, least_percent, most_percent)
    hardest_first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(hardest_first)).filter(F.col("rank") <= negatives)
    return found.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
