"""Language of a text: the language family first, then the language within it.

Families are told apart first, each against every other; within a family, one
linear support vector machine per pair of languages votes. Features are hashed
letter trigrams of the whole text, taken from its UTF-8 bytes with everything
but letters folded into one gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import slices, utf8

# Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
ROWS = 1000  # most texts handled at once
SIZE = 4096  # hashed trigram counts of a text
PER_LANGUAGE = 1000  # about how many texts of one language are used for training


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint32)
    table[128:] = np.arange(128, 256)  # parts of letters beyond ASCII
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_LETTERS = _letters()


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded text and number, as every text has :data:`SIZE` features."""
    for first, last in slices(texts):
        for start in range(first, last, ROWS):
            yield start, min(start + ROWS, last)


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`SIZE` hashed trigram weights per text, of length 1."""
    data, at = utf8(texts)
    b = _LETTERS[data]
    n = max(len(b) - 2, 0)
    grams = (b[:n] * np.uint32(0x9E3779B1) + b[1 : n + 1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    own = np.repeat(np.arange(len(texts)), np.diff(at))[:n]
    whole = np.ones(n, bool)  # a trigram may not reach into the next text
    for k in (1, 2):
        edge = at[1:-1] - k
        whole[edge[(edge >= 0) & (edge < n)]] = False
    counts = np.bincount(own[whole] * SIZE + grams[whole], minlength=len(texts) * SIZE)
    rows = np.sqrt(counts.reshape(len(texts), SIZE).astype(np.float32))
    return rows / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-9)


def linear_svm(x: np.ndarray, positive: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights and bias of a support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    cost = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9)).astype(np.float32) / len(x)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):  # accelerated gradient steps; rows have length sqrt(2)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + 0.2 * (x.T @ (2 * cost * y * slack) - decay * ahead)
        ahead, w = step + k / (k + 3) * (step - w), step
    return w


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    between: dict[tuple[str, str], np.ndarray]  # weights by pair: positive speaks for the first

    def _vote(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Winner among ``names`` per row, and its share of the pairs' support."""
        support = np.zeros((len(x), len(names)))
        for i, j in combinations(range(len(names)), 2):
            w = self.between[names[i], names[j]]
            p = 1 / (1 + np.exp(-4.0 * np.clip(x @ w[:-1] + w[-1], -7, 7)))
            support[:, i] += p
            support[:, j] += 1 - p
        best = support.argmax(axis=1)
        return best, support[np.arange(len(x)), best] / max(1, len(names) - 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        family, score = self._vote(x, names)
        out = np.empty(len(x), object)
        for k, name in enumerate(names):
            own = np.flatnonzero(family == k)
            best, part = self._vote(x[own], self.families[name])
            out[own] = np.array(self.families[name], object)[best]
            score[own] *= part
        return out, score


def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """A model of the languages seen; ``x`` holds :func:`features` rows."""
    families: dict[str, list[str]] = {}
    for code in sorted(set(languages)):
        families.setdefault(_FAMILY.get(code, code), []).append(code)
    family = np.array([_FAMILY.get(code, code) for code in languages], object)
    between = {}
    for labels, names in ((family, sorted(families)), *((languages, codes) for codes in families.values())):
        for a, b in combinations(names, 2):
            rows = np.isin(labels, [a, b])
            between[a, b] = linear_svm(x[rows], labels[rows] == a)
    return LanguageModel(families, between)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and features of each text, as places and weights: a few kilobytes, however long the text."""
    for batch in batches:
        for first, last in _slices(batch.column("text")):
            rows = features(batch.column("text").slice(first, last - first))
            places = [np.flatnonzero(row) for row in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").slice(first, last - first), pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
                pa.array([row[p].tobytes() for row, p in zip(rows, places)], pa.binary()),
            ], ["lang", "places", "weights"])


def train_language_model(docs: DataFrame, order: Column) -> LanguageModel:
    """Model of the languages in ``docs`` (``text``, ``lang``).

    Learns from about :data:`PER_LANGUAGE` texts of each language, or all where there
    are fewer: those whose hash of ``order`` lies below a limit that follows from the
    language's number of texts. Rows without text or language are left out.
    """
    usable = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {})
    limit = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, PER_LANGUAGE / n))])
    place = F.pmod(F.xxhash64(order), F.lit(1 << 30)) / (1 << 30)
    chosen = usable.filter(place < limit[F.col("lang")]).select("text", "lang")
    rows = chosen.mapInArrow(_sparse, "lang string, places binary, weights binary").toArrow().to_pylist()
    x = np.zeros((len(rows), SIZE), np.float32)
    for own, row in zip(x, rows):
        own[np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["weights"], np.float32)
    return fit(x, np.array([row["lang"] for row in rows], object))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when the model has seen no language. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _slices(batch.column("text")):
                part = batch.slice(a, b - a)
                lettered = np.array([any(map(str.isalpha, text or "")) for text in part.column("text").to_pylist()])
                names, scores = np.full(b - a, UNKNOWN, object), np.zeros(b - a)
                if model.families and lettered.any():
                    found = model.predict(features(part.column("text")))
                    names[lettered], scores[lettered] = found[0][lettered], found[1][lettered]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
