"""Each corpus operator with production settings, over the tables of one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, language, main_text, mixing, near_duplicates, nearest_neighbours, packing, part_codes, secret_scan, sharding, token_store, topk_search, toxicity
from shoplens.llm.staging import staged, table
from shoplens.llm.tokens import piece_file, tokenizer_file
from shoplens.sources.sinks import run_folder


def held_out() -> Column:
    """Whether a row is never learned from, so that results can be judged on it; by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled ones."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.filter(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that name theirs."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~held_out()), piece_file())
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and report what the files hold for each."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file(), end_id=1, numbered=True)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(docs)[0].select("doc_id", "size", "source_size", "target", "taken")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products among all vectors for every twentieth of them."""
    return topk_search.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth of them."""
    return nearest_neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one of 256 shards that each belongs to."""
    return sharding.place(table(spark, folder, "documents"), "doc_id", [f"shard-{i:03}" for i in range(256)])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    found = secret_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by at least 85 % of shared three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, least_percent=85)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, after every seventh one has changed its label to the next."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors, also summed over each label."""
    codes, books = part_codes.compress(table(spark, folder, "embeddings"))
    codes = staged(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
