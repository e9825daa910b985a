"""Language of a text: first its family, then the language within the family by pairwise linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import documents, id_checksum, sample_evenly, text_hash

UNDETERMINED = "und"
#: Language codes by family; a code that isn't listed forms a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
DIMENSIONS = 4096
#: Lower-cased ASCII letters stay, other ASCII becomes a blank, bytes of other letters stay.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def family_of(lang: str) -> str:
    return next((f for f, codes in FAMILIES.items() if lang in codes), lang)


def features(text: str | None) -> np.ndarray | None:
    """Hashed counts of the text's byte trigrams and quadgrams, damped and scaled to length 1; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    b = LETTERS[np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8)]
    three = b[:-2] * np.uint32(65_599) ^ b[1:-1] * np.uint32(40_503) ^ b[2:] * np.uint32(2_654_435)
    four = three[:-1] * np.uint32(31) + b[3:] * np.uint32(97_561)
    x = np.bincount((three * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=DIMENSIONS)
    x = np.sqrt(x + np.bincount((four * np.uint32(2_246_822_519)) >> np.uint32(20), minlength=DIMENSIONS))
    return (x / np.linalg.norm(x)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine (squared hinge loss, classes weighted evenly)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + penalty)
    for k in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - rate * (penalty * ahead - 2 * ((weight * y * slack) @ x))
        ahead = moved + k / (k + 3) * (moved - w)
        w = moved
    return w


class LanguageModel:
    """One-versus-rest classifiers for families, and one for each pair of languages within a family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        self.families = sorted({family_of(c) for c in self.langs})
        lang, family = np.array(langs), np.array([family_of(c) for c in langs])
        self.members = {f: [c for c in self.langs if family_of(c) == f] for f in self.families}
        self.by_family = np.array([fit_svm(x, family == f) for f in self.families]) if len(self.families) > 1 else None
        self.pairs = {}
        for codes in self.members.values():
            for a, b in combinations(codes, 2):
                own = (lang == a) | (lang == b)
                self.pairs[a, b] = fit_svm(x[own], lang[own] == a)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language, and a score from 0 to 1: how sure the closest decisions on the way were."""
        family, sure = self.families[0], 1.0
        if self.by_family is not None:
            margins = self.by_family[:, :-1] @ x + self.by_family[:, -1]
            best, second = np.argsort(-margins)[:2]
            family, sure = self.families[best], _squash(margins[best] - margins[second])
        codes = self.members[family]
        votes, least = dict.fromkeys(codes, 0.0), dict.fromkeys(codes, 1.0)
        for a, b in combinations(codes, 2):
            w = self.pairs[a, b]
            p = _squash(2 * float(w[:-1] @ x + w[-1]))
            for code, q in ((a, p), (b, 1 - p)):
                votes[code] += (q >= 0.5) + q / 1000  # the sum of margins settles ties
                least[code] = min(least[code], q)
        lang = max(codes, key=votes.get)
        return lang, sure * least[lang]


def _squash(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * margin)))


def fit_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``per_language`` rows a language; None if no row has both."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x.tobytes(), c) for t, c in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()) if (x := features(t)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["x", "lang"])

    rows = sorted(sample_evenly(known, "lang", per_language).mapInArrow(describe, "x binary, lang string").collect())
    return LanguageModel(np.array([np.frombuffer(r["x"], np.float32) for r in rows]), [r["lang"] for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, text_hash, lang, lang_pred and score of every row; the last two come from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(UNDETERMINED, 0.0) if shared.value is None or (x := features(t)) is None else shared.value.predict(x)
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], batch["lang"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "text_hash", "lang", "lang_pred", "score"])

    rows = docs.select("doc_id", text_hash().alias("text_hash"), "lang", "text")
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash bigint, lang string, lang_pred string, score double")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the two thirds of the documents that aren't held out."""
    docs = documents(spark, root)
    model = fit_languages(docs.where(id_checksum() % 3 != 1))
    return identify(docs, model).select("doc_id", (id_checksum() % 3 == 1).alias("held_out"), "lang_pred", "score")
