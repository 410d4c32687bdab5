"""Token ids on disk: one small zstandard frame per document.

A store is a folder with two Parquet tables, so it can lie wherever Spark can
write:

``dictionary``  one row: the shared compression dictionary and its hash.
``blocks``      about a megabyte of frames a row, in ascending document order:
                ``part`` and ``block`` (position), ``first_doc``/``last_doc``,
                ``tokens``, the ``dictionary`` hash, ``index`` with each document's
                id, byte offset, byte size and token count, and ``frames``.

A frame holds one document's ids as little-endian unsigned integers of 16 bits
if the vocabulary fits, else 32.  Short documents compress well because the
dictionary, trained on serialized id arrays, already knows common runs of ids.
A single document is read by its block's range, its index entry and its frame.

Null texts and empty texts hold the end id only.  Documents with equal ids are
kept, ordered by text; null ids come first.  An empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import bounded_sample
from shoplens.llm.tokens import pack_ids, word_ids

BLOCK_BYTES = 1 << 20
BLOCKS = (
    "part int, block int, first_doc long, last_doc long, tokens long, dictionary string, width int, "
    "index array<struct<doc_id: long, at: int, size: int, n_tokens: int>>, frames binary"
)


def _dtype(width: int) -> str:
    return f"<u{width}"


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, width: int, sample_docs: int, dictionary_bytes: int) -> bytes:
    """A dictionary from the id arrays of about ``sample_docs`` documents; empty if there are too few to train on.

    A document adds at most 2,048 ids to the training set, which bounds what the driver holds.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer), pack_ids([end_id])
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t) + end, "<u4")[:2048] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(_dtype(width)).tobytes() for x in ids], pa.binary())], ["ids"])

    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_docs).select("text")
    rows = [bytes(r.ids) for r in sample.mapInArrow(serialize, "ids binary").toLocalIterator()]
    if len(rows) < 100:
        return b""
    try:
        return zstandard.train_dictionary(dictionary_bytes, rows).as_bytes()
    except zstandard.ZstdError:  # samples too alike or too short for a dictionary
        return b""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    sample_docs: int = 1000,
    dictionary_bytes: int = 65536,
    level: int = 3,
) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), add ``end_id`` and write a store at ``path``."""
    spark = docs.sparkSession
    width = 2 if max(word_ids(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = train_dictionary(docs, tokenizer, end_id, width, sample_docs, dictionary_bytes)
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, bytearray(shared))], "hash string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer), pack_ids([end_id])
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        part, block = TaskContext.get().partitionId(), 0
        index, frames, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = [x["doc_id"] for x in index if x["doc_id"] is not None]
            values = [part, block, ids[0] if ids else None, ids[-1] if ids else None, sum(x["n_tokens"] for x in index), name, width, index, b"".join(frames)]
            return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, values, strict=True))], SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                frame = compressor.compress(ids.astype(_dtype(width)).tobytes())
                index.append({"doc_id": doc_id, "at": size, "size": len(frame), "n_tokens": len(ids)})
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, index, frames, size = block + 1, [], [], 0
        if index:
            yield row()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("tokens", pa.int64()),
        ("dictionary", pa.string()),
        ("width", pa.int32()),
        ("index", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("n_tokens", pa.int32())]))),
        ("frames", pa.binary()),
    ]
)


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids`` (packed 32-bit).

    With ``doc_ids``, only blocks whose range holds one of them are read and only those frames are opened.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    name, shared = stored["hash"], bytes(stored["bytes"])
    blocks = spark.read.parquet(f"{path}/blocks")
    each = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of about a megabyte, without its frames.
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"), F.lit(0).alias("block"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(each), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("in_part"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        near = F.lit(False)
        for d in wanted:
            near |= (F.col("first_doc") <= d) & (F.col("last_doc") >= d)
        blocks = blocks.filter(near)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        for batch in batches:
            for block in range(batch.num_rows):
                row = {n: batch.column(n)[block].as_py() for n in ("index", "frames", "start", "width", "dictionary")}
                if row["dictionary"] != name:
                    raise ValueError(f"block needs dictionary {row['dictionary']}, the store has {name}")
                start, out = row["start"], []
                for x in row["index"]:
                    if wanted is None or x["doc_id"] in wanted:
                        ids = np.frombuffer(opener.decompress(row["frames"][x["at"] : x["at"] + x["size"]]), _dtype(row["width"]))
                        out.append((x["doc_id"], start, len(ids), ids.astype("<u4").tobytes()))
                    start += x["n_tokens"]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "n_tokens", "ids"])

    found = blocks.join(starts, ["part", "block"]).select("index", "frames", "start", "width", "dictionary")
    return found.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
