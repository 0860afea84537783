"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier over character n-grams
predicts each bit, so the code forgives some wrong bits.  Decoding weighs each
bit's loss by how well its classifier did on texts kept from its training, picks
the nearest codeword and flags texts about as near to a second one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.llm.common import hashed_below

BUCKETS = 4096
_STEP = 1 << 20
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)
UNKNOWN = "und"


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed 1-, 2- and 3-grams."""
    counts = np.zeros(BUCKETS)
    for first in range(0, len(text), _STEP):
        codes = np.frombuffer(text[first:first + _STEP].lower().encode("utf-32-le", "replace"), "<u4")
        grams = codes * np.uint32(0x9E3779B1)
        for size in (1, 2, 3):
            counts += np.bincount(grams * np.uint32(0x85EBCA6B) >> _SHIFT, minlength=BUCKETS)
            if len(grams) < 2:
                break
            grams = grams[:-1] * np.uint32(0xC2B2AE35) + codes[size:]
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(n: int, most_bits: int = 31) -> np.ndarray:
    """A code of +1 and -1 with one row per class.

    Up to six classes use every way to part them in two; more use, of some random
    codes, the one whose closest rows differ most.
    """
    if n <= 6:
        ways = np.arange(1, max(2, 2 ** (n - 1)))
        return 1 - 2 * (ways >> np.arange(n)[:, None] & 1)
    random, best, widest = np.random.default_rng(3), None, -1
    for _ in range(200):
        code = random.choice([-1, 1], (n, most_bits))
        gaps = (most_bits - code @ code.T) / 2 + np.eye(n) * most_bits
        if gaps.min() > widest and (abs(code.sum(axis=0)) < n).all():
            best, widest = code, gaps.min()
    return best


@dataclass
class LanguageModel:
    """Codewords (languages x bits) and a linear classifier with a weight per bit."""

    languages: list[str]
    code: np.ndarray
    planes: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, profile: np.ndarray) -> tuple[int, float, float]:
        """Nearest codeword, its probability and the lead over the second."""
        margins = self.code * (profile @ self.planes + self.bias)
        loss = np.logaddexp(0, -margins) @ self.trust
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(chance.argmax())
        rest = np.delete(chance, best)
        return best, float(chance[best]), float(chance[best] - (rest.max() if len(rest) else 0))


def _fit(x: np.ndarray, signs: np.ndarray, steps: int = 300, penalty: float = 1e-4):
    """Logistic regression for all bits at once, by gradient steps with momentum."""
    planes, bias = np.zeros((x.shape[1], signs.shape[1]), np.float32), np.zeros(signs.shape[1])
    speed, drift = np.zeros_like(planes), np.zeros_like(bias)
    for _ in range(steps):
        pull = (-signs / (1 + np.exp(signs * (x @ planes + bias)))).astype(np.float32) / len(x)
        speed = 0.9 * speed + x.T @ pull + penalty * planes
        drift = 0.9 * drift + pull.sum(axis=0)
        planes, bias = planes - 20 * speed, bias - 2 * drift
    return planes, bias


def train(labelled: DataFrame, per_language: int = 700) -> LanguageModel:
    """Fit on about ``per_language`` whole texts of each language, picked by hash.

    ``labelled`` has doc_id, text and lang; rows without one of them don't count.
    A fifth of the texts is kept to measure each bit's classifier.
    """
    rows = labelled.select("doc_id", "text", "lang").filter(
        "doc_id is not null and text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg((per_language * 2.0**32 / F.count("*")).alias("_below"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_profile(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())],
                                             ["lang", "profile"])

    sample = (rows.join(F.broadcast(sizes), "lang").filter(hashed_below("doc_id", F.col("_below")))
              .select("lang", "text").mapInArrow(profiles, "lang string, profile binary").toPandas())
    sample = sample.sort_values(["lang", "profile"])
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(0))
    x = np.frombuffer(b"".join(sample["profile"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    code = codewords(len(languages))
    signs = code[np.searchsorted(languages, sample["lang"])]
    kept = np.arange(len(x)) % 5 == 0
    learn = ~kept if (~kept).any() else kept
    planes, bias = _fit(x[learn], signs[learn])
    right = ((x[kept] @ planes + bias) * signs[kept] > 0).mean(axis=0)
    return LanguageModel(languages, code, planes, bias, np.maximum(2 * right - 1, 0.05))


def identify(model: LanguageModel, text: str = "text", least_lead: float = 0.2) -> Column:
    """A struct of lang_pred, score (0 to 1) and ambiguous for a text column.

    A null text, one without a letter, and any text when nothing could be
    learned are ``und`` with score 0.  ``ambiguous`` texts have a second
    language within ``least_lead`` of the first.
    """
    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def decoded(texts: pa.Array) -> pa.Array:
        found = [model.decode(ngram_profile(t.as_py())) if t.is_valid else None for t in texts]
        names, scores, leads = zip(*[(model.languages[f[0]], f[1], f[2]) if f else (UNKNOWN, 0.0, 0.0)
                                     for f in found]) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array([lead < least_lead for lead in leads], pa.bool_())],
            ["lang_pred", "score", "ambiguous"])

    lettered = F.when(F.col(text).rlike(r"\p{L}") & F.lit(bool(model.languages)), F.col(text))
    return decoded(lettered)
