"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word beginnings is learned from labelled texts, so inflected forms
count too.  Per text, the features are the density and number of lexicon words,
how many of them stand near a second-person word, and the rates of capitals,
exclamation and question marks, other punctuation, and letters broken up by
digits or signs.  Gradient-boosted trees turn them into a raw score, which
isotonic regression on texts left out of the trees turns into a probability.

Null and blank texts have features of 0 and get a score like any other text.
Repeated rows get equal scores.  Without labels of both kinds, every score is
the share of toxic labels, or 0 if there are none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import bounded_sample, hash_share, staged
from shoplens.llm.texts import add_from_texts

FEATURES = ["lexicon_rate", "lexicon_hits", "lexicon_kinds", "near_you", "capitals", "exclaiming", "punctuation", "obfuscated", "length"]
#: Second-person words of the common languages.
YOU = re.compile(r"\b(?:you|your|yours|yourself|u|ur|du|dich|dir|dein\w*|ihr|euch|tu|toi|te|vous|votre|vos|tú|ti|tus|usted|ustedes|vosotros)\b")
NEAR = 40
STEM = re.compile(r"[^\W\d_]{4,}")
STEM_LENGTHS = (4, 5, 6)

_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN[[ord(c) for c in "0123456789*@#$%!|+.-_"]] = True
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of these batches each word beginning occurs."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(STEM.findall((text or "").lower()))
            counts[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
    for toxic, found in counts.items():
        stems = list(found)
        for at in range(0, len(stems), 50_000):
            part = stems[at : at + 50_000]
            yield pa.RecordBatch.from_pydict({"stem": part, "toxic": pa.array([toxic] * len(part), pa.int32()), "n": [found[s] for s in part]})


def learn_lexicon(texts: DataFrame, toxic: int, clean: int, least_share: float = 0.01, odds: float = 20.0, size: int = 1000) -> list[str]:
    """Word beginnings in at least ``least_share`` of the toxic texts, ``odds`` times as common there as elsewhere."""
    counts = texts.select("text", "toxic").mapInArrow(_stem_counts, "stem string, toxic int, n long")
    counts = counts.groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("good") + 0.5)
    found = counts.filter((F.col("bad") >= max(3, least_share * toxic)) & (ratio >= odds)).orderBy(F.desc(F.col("bad") * F.log(ratio)), "stem")
    stems = {r["stem"] for r in found.limit(size).collect()}
    return sorted(s for s in stems if not any(s[:n] in stems for n in range(1, len(s))))


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` without their text but with ``_features``, in the order of ``FEATURES``."""

    def prepare():
        finder = ahocorasick.Automaton()
        for stem in lexicon:
            finder.add_word(stem, stem)
        finder.make_automaton()
        return lambda texts: [pa.array([text_features(t or "", finder) for t in texts], pa.list_(pa.float64()))]

    return add_from_texts(docs, prepare, {"_features": "array<double>"}).withColumn("_features", array_to_vector("_features"))


def text_features(text: str, finder: ahocorasick.Automaton) -> list[float]:
    low, raw = text.lower(), np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    hits, near, kinds = 0, 0, set()
    if len(finder):
        for end, stem in finder.iter(low):
            start = end - len(stem) + 1
            if start == 0 or not low[start - 1].isalpha():
                hits += 1
                kinds.add(stem)
                near += bool(YOU.search(low, max(0, start - NEAR), end + NEAR))
    seen = np.bincount(raw, minlength=256)
    size, words = max(1, len(raw)), max(1, seen[32] + seen[9] + seen[10] + 1)
    sign, letter = _SIGN[raw], _LETTER[raw]
    broken = np.count_nonzero(sign[1:-1] & letter[:-2] & letter[2:])
    marks = seen[33] + seen[63]
    return [hits / words, np.log1p(hits), len(kinds), near / words, seen[65:91].sum() / size, marks / size, (seen[_PUNCTUATION].sum() - marks) / size, broken / words, np.log(words)]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, rounds: int = 15, depth: int = 3) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled texts; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    labels = labels.filter("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(bounded_sample(labels, "_id", sample_rows))  # at most about sample_rows rows of two numbers
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).drop("_id")
    # Both kinds of texts are shared out evenly, so that few toxic ones don't all fall to one use.
    kind = Window.partitionBy("toxic")
    shuffled = kind.orderBy(hash_share(F.lit("part"), "doc_id"), "doc_id")
    texts = staged(texts.withColumn("part", (F.row_number().over(shuffled) - 0.5) / F.count("*").over(kind)), "toxicity")
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    base_rate = toxic / max(1, toxic + clean)
    if not toxic or not clean:
        return ToxicityModel([], None, None, base_rate)
    # The lexicon, the trees and the calibration each see texts of their own, so none is judged by what it learned from.
    part = F.col("part")
    for_words, for_trees = texts.filter(part < 0.5), texts.filter(part >= 0.5)
    lexicon = learn_lexicon(for_words, toxic // 2, clean // 2)
    measured = staged(with_features(for_trees, lexicon), "toxicity")
    grown, left_out = measured.filter(part < 0.75).coalesce(4), measured.filter(part >= 0.75).coalesce(4)
    if grown.select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None, base_rate)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(grown)
    raw = trees.transform(left_out).select(F.col("toxic").cast("double").alias("label"), vector_to_array("probability")[1].alias("features"))
    # Texts of one kind only would turn every score into that kind's.
    calibration = IsotonicRegression().fit(raw) if raw.select("label").distinct().count() > 1 else None
    return ToxicityModel(lexicon, trees, calibration, base_rate)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without their text, with ``score``: the probability from 0 to 1 that a text is toxic."""
    keep = [c for c in docs.columns if c not in ("text", "score")]
    if model.trees is None:
        return docs.select(*keep, F.lit(model.base_rate).alias("score"))
    rows = docs.select(F.struct(*keep).alias("_row"), "text")
    raw = vector_to_array("probability")[1].alias("_raw")
    scored = model.trees.transform(with_features(rows, model.lexicon)).select("_row", raw)
    if model.calibration is not None:
        calibrated = model.calibration.setFeaturesCol("_raw").setPredictionCol("_calibrated").transform(scored)
        # A thousandth of the raw score keeps the order of texts that share a calibrated step.
        scored = calibrated.select("_row", ((F.col("_calibrated") + 0.001 * F.col("_raw")) / 1.001).alias("_raw"))
    return scored.select(*[F.col("_row")[c].alias(c) for c in keep], F.col("_raw").alias("score"))
