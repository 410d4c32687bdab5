"""Tell the language of a text by the probability of its words under each language.

A language is a probability for each piece of a fixed public vocabulary.  A
word can be cut into pieces in many ways; the forward algorithm sums the
probabilities of all of them, so no single segmentation has to be right.
Piece probabilities are fitted by expectation maximisation, in which every
segmentation of a training word counts by its probability.

Texts that are null or hold no letter get ``und`` and a score of 0, as does
every text if nothing was learned.  Equal scores go to the language that is
first by name.  Repeated rows get equal predictions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import hash_share, staged
from shoplens.llm.texts import add_from_texts

WORD = re.compile(r"[^\W\d_]+")
START = "▁"
#: Probability of a character that no piece covers, the same in every language.
UNKNOWN = 1e-8
LONGEST_WORD = 40


def public_pieces(path: str) -> list[str]:
    """The lower-case pieces of letters of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.lstrip(START).isalpha() or p == START)


def spelled(word: str) -> list[str]:
    """A word as the model reads it; very long ones, as in texts without spaces, in parts."""
    return [START + word] if len(word) <= LONGEST_WORD else [(START if not i else "") + word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


class PieceModel:
    """Word probabilities under several languages at once."""

    def __init__(self, pieces: dict[str, int], probabilities: np.ndarray, limit: int = 300_000):
        self.pieces = pieces
        #: The row behind the last holds what isn't a piece; the one after it, an unknown character.
        self.table = np.vstack([probabilities, np.zeros((1, probabilities.shape[1])), np.full((1, probabilities.shape[1]), UNKNOWN)])
        self.longest = max(map(len, pieces), default=1)
        self.limit = limit
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, probabilities.shape[1]))

    def cuts(self, words: list[str], start: int, end: int) -> np.ndarray:
        """The table row of the piece from ``start`` to ``end`` in each word."""
        none = len(self.pieces) + (end - start == 1)
        get = self.pieces.get
        return np.array([get(w[start:end], none) for w in words])

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (all of one length) in each language, over all segmentations."""
        n = len(words[0])
        sums = np.zeros((n + 1, len(words), self.table.shape[1]))
        sums[0] = 1
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                sums[end] += sums[start] * self.table[self.cuts(words, start, end)]
        return np.log(np.maximum(sums[n], 1e-300))

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.limit:
            self.known, self.scores = {}, self.scores[:0]
        by_length: dict[int, list[tuple[str, str]]] = {}
        for word in words:
            for part in spelled(word):
                by_length.setdefault(len(part), []).append((word, part))
        at = {w: i for i, w in enumerate(words)}
        new = np.zeros((len(words), self.table.shape[1]))
        for pairs in by_length.values():
            for i in range(0, len(pairs), 20_000):
                part = pairs[i : i + 20_000]
                np.add.at(new, [at[w] for w, _ in part], self.forward([p for _, p in part]))
        self.known |= {w: len(self.scores) + i for w, i in at.items()}
        self.scores = np.vstack([self.scores, new])

    def text_scores(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The log probability of each text in each language; None for one without letters."""
        found = [WORD.findall((t or "").lower()) for t in texts]
        words = set().union(*found)
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.limit:
            new = words
            self.known, self.scores = {}, self.scores[:0]
        if new:
            self.learn(new)
        lettered = [any(any(map(str.isalpha, w)) for w in f) for f in found]
        return [self.scores[np.fromiter(map(self.known.__getitem__, f), "int64", len(f))].sum(0) if ok else None for f, ok in zip(found, lettered, strict=True)]


def fit_pieces(words: pd.DataFrame, vocabulary: list[str], rounds: int = 3) -> pd.DataFrame:
    """Piece probabilities of one language from its words (``word``, ``n``)."""
    index = {p: i for i, p in enumerate(vocabulary)}
    probability = np.full((len(vocabulary), 1), 1 / max(1, len(vocabulary)))
    by_length: dict[int, list[tuple[str, int]]] = {}
    for word, n in zip(words["word"], words["n"], strict=True):
        for part in spelled(word):
            by_length.setdefault(len(part), []).append((part, n))
    for _ in range(rounds):
        model = PieceModel(index, probability)
        expected = np.zeros(len(model.table))
        for n, pairs in by_length.items():
            parts, weight = [p for p, _ in pairs], np.array([w for _, w in pairs], float)
            cuts = {(i, j): model.cuts(parts, i, j) for j in range(1, n + 1) for i in range(max(0, j - model.longest), j)}
            ahead, behind = np.zeros((n + 1, len(parts))), np.zeros((n + 1, len(parts)))
            ahead[0] = behind[n] = 1
            for (i, j), rows in cuts.items():
                ahead[j] += ahead[i] * model.table[rows, 0]
            for (i, j), rows in sorted(cuts.items(), reverse=True):
                behind[i] += model.table[rows, 0] * behind[j]
            for (i, j), rows in cuts.items():
                share = ahead[i] * model.table[rows, 0] * behind[j] / np.maximum(ahead[n], 1e-300)
                expected += np.bincount(rows, weight * share, len(expected))
        counts = expected[: len(vocabulary)]
        probability = ((counts + 0.01) / (counts.sum() + 0.01 * len(vocabulary)))[:, None]
    used = counts > 0.01
    return pd.DataFrame({"piece": np.array(vocabulary, object)[used], "p": probability[used, 0], "rest": 0.01 / (counts.sum() + 0.01 * len(vocabulary))})


def fit(docs: DataFrame, vocabulary_file: str, sample_docs: int = 3000, least_docs: int = 200) -> tuple[list[str], dict[str, int], np.ndarray]:
    """Languages, pieces and their probabilities, from about ``sample_docs`` texts with a ``lang``.

    Of a language too rare to have ``least_docs`` among them, about that many are taken, or all it has.
    """
    vocabulary = public_pieces(vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts.update((lang, w) for w in WORD.findall((text or "").lower()))
        pairs = list(counts)
        for at in range(0, len(pairs), 50_000):
            part = pairs[at : at + 50_000]
            yield pa.RecordBatch.from_pydict({"lang": [p[0] for p in part], "word": [p[1] for p in part], "n": [counts[p] for p in part]})

    def learn(key: tuple[str], words: pd.DataFrame) -> pd.DataFrame:
        return fit_pieces(words, vocabulary).assign(lang=key[0])

    named = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = staged(named.groupBy("lang").agg(F.count("*").alias("texts")), "language")
    total = sizes.agg(F.sum("texts")).first()[0] or 1
    share = F.greatest(F.lit(sample_docs / total), least_docs / F.col("texts"))
    sample = named.join(sizes, "lang").filter(hash_share(F.lit("sample"), "doc_id") < share)
    counts = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # One task learns one language, from the words of the bounded sample only.
    found = counts.groupBy("lang").applyInPandas(learn, "piece string, p double, rest double, lang string").toPandas()
    languages, pieces = sorted(found["lang"].unique()), {p: i for i, p in enumerate(sorted(found["piece"].unique()))}
    table = np.zeros((len(pieces), len(languages)))
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        table[:, i] = own["rest"].iloc[0]
        table[own["piece"].map(pieces), i] = own["p"]
    return languages, pieces, table


def predict(docs: DataFrame, model: tuple[list[str], dict[str, int], np.ndarray]) -> DataFrame:
    """``docs`` without their text, with ``lang_pred`` and ``score``, the language's share of all languages' probability."""
    languages, pieces, table = model

    def prepare():
        scorer = PieceModel(pieces, table)

        def tell(texts: list[str | None]) -> list[pa.Array]:
            names, shares = [], []
            for found in scorer.text_scores(texts) if languages else [None] * len(texts):
                best = None if found is None else int(found.argmax())
                names.append("und" if best is None else languages[best])
                shares.append(0.0 if best is None else float(1 / np.exp(found - found[best]).sum()))
            return [pa.array(names, pa.string()), pa.array(shares, pa.float64())]

        return tell

    return add_from_texts(docs, prepare, {"lang_pred": "string", "score": "double"})
