"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from shoplens.llm.queries import held_out
from shoplens.llm.staging import staged, table
from shoplens.llm.tokens import tokenizer_file

#: Documents at least this likely to be toxic go.
TOXIC = 0.3
END_OF_TEXT = 1


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; all of them if the labels are too few or too alike to learn from."""
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out()))
    if model.trees is None:  # every score would be the same
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return toxicity.score(rows, model).filter(F.col("score") < TOXIC).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one of smallest id, of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates.near_duplicates(docs, words=5, least_percent=80).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of passwords, tokens and keys."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them; where it takes a part, that part."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), END_OF_TEXT, numbered=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
