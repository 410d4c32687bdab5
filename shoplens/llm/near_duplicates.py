"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one class from the start.  For the others,
SuperMinHash gives each set a signature: every shingle deals its ranks over the
slots by a random permutation of its own, and the dealing stops as soon as no
later rank can win a slot.  Classes whose signatures agree in a whole band are
candidates.  Connected candidates come together in one task.  There, each text
counts the shingles it shares with the others on full sets, and linked groups are
joined at once.  Only a text's group leaves the task, never a list of pairs.  If
candidates are too many for one task, they meet representatives instead of each
other, so that the work for a large group of copies grows with its size.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A
text with fewer words than a shingle is one shingle; a text without words, or
null, has none and is linked with nothing.  Rows with the same id are linked.
A row without an id is linked with nothing and has no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import staged
from shoplens.llm.texts import add_from_texts

BANDS, BAND_SLOTS = 30, 5
SLOTS = BANDS * BAND_SLOTS

_chance = np.random.default_rng(20240229)
#: A random number for each byte: equal for a letter and its capital, 0 for white space.
_BYTES = _chance.integers(1, 1 << 63, 256, "uint64") | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES[_SPACE] = 0
_ODD = _chance.integers(1, 1 << 63, 64, "uint64") | np.uint64(1)
_TURNS = np.arange(1, SLOTS + 1, dtype="uint64") * _ODD[0]
_powers = np.ones(1, "uint64")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit number for each word, from its bytes and their places."""
    global _powers
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(raw) else np.zeros(0, "int64")
    if not len(starts):
        return np.zeros(0, "uint64")
    lengths = np.diff(starts, append=len(raw))
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * lengths.max(), 0x9E3779B97F4A7C15, "uint64"))
    places = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(_BYTES[raw[starts[0] :]] * _powers[places], starts - starts[0]))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit numbers."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - words + 1)
    if len(hashes) < words:
        words = len(hashes)
    found = np.zeros(count, "uint64")
    for i in range(words):
        found += hashes[i : i + count] * _ODD[i]
    return np.unique(mixed(found + np.uint64(words)))


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash: for each slot the least (round, rank) that an element dealt it, as one number."""
    least = np.full(SLOTS, np.iinfo("uint64").max)
    order, rows = None, np.arange(len(elements))
    for turn in range(SLOTS):
        drawn = mixed(elements + _TURNS[turn])
        swap = turn + ((drawn >> np.uint64(32)) % np.uint64(SLOTS - turn)).astype("int64")
        if turn == 0:
            slot, first_swap = swap, swap
        else:
            if order is None:  # only now is the first exchange needed
                order = np.tile(np.arange(SLOTS, dtype="int16"), (len(elements), 1))
                order[rows, first_swap], order[:, 0] = 0, first_swap
            slot = order[rows, swap].astype("int64")
            order[rows, swap] = order[:, turn]
        np.minimum.at(least, slot, np.uint64(turn << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        if int(least.max()) >> 32 <= turn:  # every slot holds a rank of a round no later than this one
            break
    return least


def band_keys(slots: np.ndarray) -> np.ndarray:
    bands = slots.reshape(BANDS, BAND_SLOTS)
    return mixed((mixed(bands) * _ODD[:BAND_SLOTS]).sum(1) + _ODD[BAND_SLOTS : BAND_SLOTS + BANDS]).view("int64")


def measured(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``n_shingles``, the set's fingerprint (``f1``, ``f2``) and its ``bands``."""

    def prepare():
        def measure(texts: list[str | None]) -> list[pa.Array]:
            sizes, prints, bands = [], [], []
            for text in texts:
                found = shingles(text, words)
                sizes.append(len(found))
                prints.append((found.sum(dtype="uint64"), mixed(found ^ _ODD[1]).sum(dtype="uint64")))
                bands.append(band_keys(signature(found)) if len(found) else np.zeros(0, "int64"))
            f1, f2 = np.array(prints, "uint64").view("int64").T
            return [pa.array(sizes, pa.int64()), pa.array(f1.copy()), pa.array(f2.copy()), pa.array(bands, pa.list_(pa.int64()))]

        return measure

    return add_from_texts(docs, prepare, {"n_shingles": "long", "f1": "long", "f2": "long", "bands": "array<long>"})


def smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges ``a``-``b``, and for each the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, ends = np.arange(len(nodes)), ends.reshape(2, -1)
    while True:
        low, high = np.sort(root[ends], axis=0)
        if (low == high).all():
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for edges ``a``-``b`` of different nodes.

    Nodes are linked to smaller and smaller neighbours, on either side by turns, until only stars are left.
    As soon as no more than ``task_edges`` edges remain, one task finishes them without further shuffles.
    """

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
        if ends:
            node, root = smallest_connected(*map(np.concatenate, zip(*ends, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(node[node != root]), pa.array(root[node != root])], ["node", "root"])

    edges = staged(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "components")
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(edges)
    while before[0] > task_edges:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = staged(smaller.select("e.*").filter("a != b").distinct(), "components")
        after = state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
    return staged(edges.coalesce(1).mapInArrow(finish, "node long, root long"), "components")


def joined(ids: np.ndarray, texts: list[str], words: int, least_percent: int, asked: np.ndarray | None = None, first: np.ndarray | None = None) -> pd.DataFrame:
    """For each of these texts (``a``) the smallest id that confirmed links lead to (``b``).

    Only links of texts in the mask ``asked`` are looked for (default: all).  With representatives in the
    mask ``first``, ``loose`` tells which texts are linked with none of them, and ``visits`` names one of each
    group that a text isn't in, but whose representatives are so close that it may be linked with their followers.
    """
    sets = [shingles(t, words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    # Which texts hold a shingle: those from ``begin`` of it to that of the next.
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(shingle, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(ids))
    loose, close = np.zeros(len(ids), bool), {}
    for i in range(len(ids)) if asked is None else np.flatnonzero(asked):
        own = shingle[starts[i] : starts[i] + sizes[i]]
        shared = np.bincount(np.concatenate([holders[begin[s] : begin[s + 1]] for s in own]), minlength=len(ids))
        together = sizes + sizes[i] - shared
        near = 100 * shared >= least_percent * together
        linked = np.unique(group[near])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
        if first is not None and not first[i]:
            loose[i] = not near[first].any()
            # Distances between sets add up: a text is at most twice as far from a representative as from its follower.
            close[i] = np.flatnonzero(first & (100 * shared >= (2 * least_percent - 100) * together))
    visits = [[] for _ in ids]
    for i, found in close.items():
        groups, at = np.unique(group[found], return_index=True)
        visits[i] = ids[found[at[groups != group[i]]]]
    return pd.DataFrame({"a": ids, "b": pd.Series(ids).groupby(group).transform("min"), "first": False if first is None else first, "loose": loose, "visits": visits})


def in_blocks(texts: DataFrame, key: str, task_docs: int, task_chars: int) -> DataFrame:
    """How many ``blocks`` of a size for one task the texts of each ``key`` fill."""
    blocks = F.greatest(F.ceil(F.count("*") / task_docs), F.ceil(F.sum(F.length("text")) / task_chars))
    return texts.groupBy(key).agg(blocks.alias("blocks"))


def paired_blocks(texts: DataFrame, turn: int, through_first: bool) -> DataFrame:
    """Deal texts out to tasks ``(root, low, high)``, each with two of the group's ``blocks``.

    All pairs of blocks meet, or only those with the first one, which copies each text about once.
    """
    own = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.col("blocks"))
    texts = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    texts = texts.filter("own != other" + (" and (own = 0 or other = 0)" if through_first else ""))
    return texts.select("doc_id", "text", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")


def visitors_links(texts: DataFrame, compared: DataFrame, confirm, task_docs: int, task_chars: int) -> DataFrame | None:
    """Links between texts and the followers of representatives that they are close to, but not joined with yet.

    All texts have met all representatives before, so only followers are visited.
    """
    pieces = components(compared)
    ids = compared.select("a", "first").distinct().join(pieces, F.col("a") == F.col("node"), "left")
    ids = staged(ids.select("a", "first", F.coalesce("root", "a").alias("piece")), "near")
    followers = ids.filter("not first").select("a", "piece")
    visits = compared.select("a", F.explode("visits").alias("host")).distinct().join(followers, "a").withColumnRenamed("piece", "own")
    hosts = ids.select(F.col("a").alias("host"), "piece").join(followers.select("piece").distinct(), "piece", "left_semi")
    visits = staged(visits.join(hosts, "host").filter("own != piece").select("a", "piece").distinct(), "near")
    if visits.isEmpty():
        return None
    members = followers.join(visits.select("piece").distinct(), "piece", "left_semi")
    sides = []
    for side in (members, visits):
        found = texts.join(side, F.col("doc_id") == F.col("a")).select("doc_id", "text", "piece")
        sides.append((found, in_blocks(found, "piece", task_docs, task_chars)))
    tasks = None
    for visitor, ((found, own), (_, other)) in enumerate([sides, sides[::-1]]):
        found = found.join(own, "piece").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).drop("blocks").join(other, "piece")
        found = found.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        low, high = ("other", "own") if visitor else ("own", "other")
        found = found.select("doc_id", "text", "piece", F.col(low).alias("low"), F.col(high).alias("high"), F.lit(bool(visitor)).alias("asked"))
        tasks = found if tasks is None else tasks.union(found)
    return tasks.groupBy("piece", "low", "high").applyInPandas(confirm, "a long, b long")


def confirmed_links(texts: DataFrame, bands: DataFrame, words: int, least_percent: int, task_docs: int, task_chars: int) -> DataFrame:
    """``a`` and ``b``: links that lead from each text to all that it is connected with.

    Texts that share a band are compared in one task if they fill two blocks at most.  In a larger group, one
    block of representatives meets every other block.  Texts close to representatives of
    another group then visit that group, and those linked with none are grouped anew.
    If these are still more than half, all their blocks meet.
    """

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["asked"].to_numpy() if "asked" in group else None
        return joined(group["doc_id"].to_numpy(), group["text"].tolist(), words, least_percent, asked)[["a", "b"]]

    def confirm_through_first(group: pd.DataFrame) -> pd.DataFrame:
        return joined(group["doc_id"].to_numpy(), group["text"].tolist(), words, least_percent, first=(group["own"] == 0).to_numpy())

    links, turn, through_first = None, 0, True
    while True:
        shared = bands.groupBy("band").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).filter("first != last")
        near = components(bands.join(shared, "band").select(F.col("class_id").alias("a"), F.col("first").alias("b")))
        members = near.union(near.select("root", "root").distinct())
        found = texts.join(members, F.col("doc_id") == F.col("node")).select("doc_id", "text", "root")
        large = staged(in_blocks(found, "root", task_docs, task_chars).filter("blocks > 2"), "near")
        whole = found.join(large, "root", "left_anti").groupBy("root").applyInPandas(confirm, "a long, b long")
        links = whole if links is None else links.union(whole)
        if large.isEmpty():
            return links
        tasks = paired_blocks(found.join(large, "root"), turn, through_first).groupBy("root", "low", "high")
        if not through_first:
            return links.union(tasks.applyInPandas(confirm, "a long, b long"))
        compared = staged(tasks.applyInPandas(confirm_through_first, "a long, b long, first boolean, loose boolean, visits array<long>"), "near")
        links = links.union(compared.select("a", "b"))
        visited = visitors_links(texts, compared, confirm, task_docs, task_chars)
        links = links if visited is None else links.union(visited)
        loose = compared.filter("loose").select("a").distinct()
        through_first = 2 * loose.count() < compared.select("a").distinct().count()
        bands, turn = bands.join(loose, F.col("class_id") == F.col("a"), "left_semi"), turn + 1


def near_duplicates(docs: DataFrame, words: int = 5, least_percent: int = 80, task_docs: int = 1000, task_chars: int = 32_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether it is its component's smallest) for each row.

    Documents are linked if 100 * intersection >= ``least_percent`` * union of their sets of ``words``-word shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = staged(measured(docs, words), "near")
    print_ = ["n_shingles", "f1", "f2"]
    classes = sets.filter("n_shingles > 0 and doc_id is not null").groupBy(*print_)
    classes = staged(classes.agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")), "near")

    # An id may also belong to a row without words, which is no candidate.
    texts = docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    bands = classes.select("class_id", F.explode("bands").alias("band"))
    links = components(confirmed_links(texts, bands, words, least_percent, task_docs, task_chars))
    own_class = classes.select(*print_, "class_id").join(links, F.col("class_id") == F.col("node"), "left")
    own_class = own_class.select(*print_, F.coalesce("root", "class_id").alias("component_id"))
    out = sets.select("doc_id", *print_).join(own_class, print_, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
