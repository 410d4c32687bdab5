"""Mix documents of several sources to target weights, in blocks of words.

Each source's documents form one long stream of words, cut into blocks of a
fixed length, which is less for small sources.  A source's target says how many
slots of the mix it fills, and each slot draws its output shard, so what a shard
takes of each source is a multinomial draw.  The shard's slots go through a pseudorandom permutation of the source's
block numbers, each shard where the one before it ended, so every block is used
once before any is used again.  Blocks then meet their documents by index.  All
of it is built-in DataFrame operations.

Targets share the size of the whole input by weight.  No target exceeds
``max_repeats`` times its source's size; what is cut off is shared by weight
among the others.  A null source is a source of its own, after all others.
Null, empty and blank texts have size 0 and are never taken.  Repeated rows
count as documents of their own.  An empty table gives an empty result.
Other columns travel along under any name; those named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD
#: Prime above any source's number of blocks, so that multiplying by it permutes them.
STEP = (1 << 61) - 1
#: Slots that one row stands for until a task counts them out.
SLOTS_PER_ROW = 100_000
#: Small sources have at least about this many blocks, so that their targets are met closely.
LEAST_BLOCKS = 256
ROWS_PER_BUCKET = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` in words; one row for each source.

    ``sizes`` has ``source`` and ``source_size``.  ``weights`` are dealt to the sources by name, repeating.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    named = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    named = named.withColumn("most", max_repeats * F.col("source_size"))
    # Sources in the order in which they reach their limit as the amount per weight rises.
    rising = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    filled = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    # The amount per weight rises with each source that is full and falls once those with room are left out too.
    level = F.max("level").over(Window.partitionBy())
    level = named.withColumn("level", (total - filled) / open_weight).withColumn("level", level)
    return level.select("source_no", "source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")).alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 128,
    shard_slots: int = 1024,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Documents with their share of the mix, and the mix's slots.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` in words, and keeps its other columns.  The first
    result adds ``source_size``, ``target``, ``taken`` (words, repeats counted), ``_at`` (the document's
    first word in its source's stream), ``_block_words`` and ``_uses`` (how often each of its blocks is used).  The second has
    ``shard``, ``slot`` (order within it), ``source_no`` and ``block``.
    """
    results = ("source_size", "target", "taken", "_at", "_block_words", "_uses")
    columns = [c for c in docs.columns if c not in results]
    others = [c for c in columns if c not in ("doc_id", "source", "size")]
    # Packed away, they can't meet the names used on the way.
    docs = docs.select("doc_id", "source", "size", *([F.struct(*others).alias("_others")] if others else []))
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    buckets = docs.select("doc_id").count() // ROWS_PER_BUCKET + 1
    docs = docs.withColumn("_bucket", F.pmod(hashed, F.lit(buckets)))
    bucket_sizes = staged(docs.groupBy("source", "_bucket").agg(F.sum("size").alias("words")), "mixing")
    targets = source_targets(bucket_sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    targets = targets.withColumn("_block_words", length).withColumn("blocks", F.ceil(F.col("source_size") / F.col("_block_words")))
    slots = F.least(F.round(F.col("target") / F.col("_block_words")).cast("long"), max_repeats * F.col("blocks"))
    targets = staged(targets.withColumn("slots", slots), "mixing")

    # Two running sums, over buckets and inside each, place every document in its source's stream.
    before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_no", "_bucket").orderBy("doc_id", "size")
    same = bucket_sizes["source"].eqNullSafe(targets["source"])
    starts = bucket_sizes.join(targets, same).select(
        targets["source"].alias("_source"), "source_no", F.col("_bucket").alias("_b"), "source_size", "target", "_block_words",
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("_before"),
    )
    placed = docs.join(starts, docs["source"].eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
    placed = placed.withColumn("_nth", F.row_number().over(inside)).withColumn(
        "_at", F.col("_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    placed = staged(placed.drop("_source", "_b", "_before"), "mixing")

    dealt = deal_slots(targets, shard_slots, seed)
    uses = dealt.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    last = F.col("_at") + F.col("size") - 1
    row = ["source_no", "_bucket", "_nth"]
    pieces = placed.filter("size > 0").select(
        *row, "_at", last.alias("_last"), "_block_words",
        F.explode(F.sequence(F.floor(F.col("_at") / F.col("_block_words")), F.floor(last / F.col("_block_words")))).alias("block"),
    )
    covered = F.least(F.col("_last") + 1, (F.col("block") + 1) * F.col("_block_words")) - F.greatest("_at", F.col("block") * F.col("_block_words"))
    times = F.coalesce("uses", F.lit(0))
    # The planner takes the slots for as few rows as the sources they grow from and would broadcast them.
    taken = pieces.join(uses.hint("merge"), ["source_no", "block"], "left").groupBy(*row).agg(
        F.sum(covered * times).alias("taken"), F.array_sort(F.collect_list(F.struct("block", times.alias("uses")))).alias("_uses")
    )
    mixed = placed.join(taken, row, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    kept = [F.col("_others")[c].alias(c) if c in others else c for c in columns]
    return mixed.select(*kept, "source_size", "target", "taken", "_at", "_block_words", F.col("_uses.uses").alias("_uses")), dealt


def deal_slots(targets: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """Every source's slots over shards of about ``shard_slots``, each with its block."""
    all_slots = F.sum("slots").over(Window.partitionBy())
    sources = targets.select("source_no", "blocks", F.lit(0).cast("long").alias("start"), F.col("slots").alias("end"), F.ceil(all_slots / shard_slots).alias("shards"))
    drawn = _counted_out(sources, "draw").withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source_no", "draw"), "shards"))
    counts = drawn.groupBy("source_no", "blocks", "shard").count()
    # Every shard goes on where the one before it ended.
    counts = counts.withColumn("end", F.sum("count").over(Window.partitionBy("source_no").orderBy("shard")))
    each = _counted_out(counts.withColumn("start", F.col("end") - F.col("count")), "nth")
    # Decimals, as the product can pass 64 bits.
    number = lambda value: value.cast("decimal(18,0)")
    turn = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.col("blocks"))  # each source starts elsewhere
    block = (number(F.col("nth") % F.col("blocks")) * F.lit(STEP).cast("decimal(20,0)") % number(F.col("blocks"))).cast("long")
    return each.select("shard", F.xxhash64(F.lit(seed), "source_no", "nth").alias("slot"), "source_no", ((block + turn) % F.col("blocks")).alias("block"))


def _counted_out(ranges: DataFrame, name: str) -> DataFrame:
    """A row for each number from ``start`` up to, but without, ``end``; long ranges are shared by many tasks."""
    parts = ranges.filter("end > start").withColumn("_first", F.explode(F.sequence("start", F.col("end") - 1, F.lit(SLOTS_PER_ROW).cast("long"))))
    # With a fixed number of partitions, the few rows aren't gathered in one task before they grow.
    parts = parts.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "_first")
    return parts.withColumn(name, F.explode(F.sequence("_first", F.least(F.col("_first") + SLOTS_PER_ROW, "end") - 1))).drop("_first")


def mixed_documents(docs: DataFrame, block_words: int = 128, **settings) -> DataFrame:
    """The mix as documents: one row for each time a document is used, with the columns of ``docs``.

    A document whose blocks are all used comes back whole.  Otherwise its text is
    the passages taken, in order, with the white space before each word.
    """
    document = F.col("document")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    mixed, _ = mix(sized, block_words=block_words, **settings)
    copies = mixed.filter("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.array_max("_uses").cast("int"))))
    first = F.floor(F.col("_at") / F.col("_block_words"))
    words = F.regexp_extract_all(document["text"], F.lit(SPACED_WORD), F.lit(0))
    used = F.filter(words, lambda _, i: F.get("_uses", (F.floor((F.col("_at") + i) / F.col("_block_words")) - first).cast("int")) >= F.col("_copy"))
    text = F.when(F.array_min("_uses") >= F.col("_copy"), document["text"]).otherwise(F.ltrim(F.array_join(used, "")))
    copies = copies.withColumn("_text", text)
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return copies.select(*[new.get(c, document[c]).alias(c) for c in docs.columns])


def word_count(text: str):
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
