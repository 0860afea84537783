"""Toxicity classifier that doesn't judge by whom a text mentions.

A linear classifier over words and word beginnings, so that inflected and
compounded forms count too; scripts without spaces between words give runs of
characters instead.  In training, identity terms of the labelled texts
are swapped for others of their group, and every change of the score by such a
swap is penalised: a neutral mention of a group doesn't make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.llm.common import hashed_below, sample_rate, text_slices
from newsloom.llm.words import mix

# Terms that name groups of people; those of a line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "frauen", "männer", "femmes", "hommes",
     "mujeres", "hombres"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "muslime", "christen",
     "juden", "musulmans", "chrétiens", "juifs", "musulmanes", "cristianos", "judíos"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual", "queer"),
    ("immigrant", "refugee", "foreigner", "native", "ausländer", "flüchtling", "immigré",
     "réfugié", "inmigrante", "refugiado"),
    ("disabled", "deaf", "blind", "autistic", "old", "young", "elderly"),
)
#: Text handled at once; its features take many times the memory.
SLICE_BYTES = 1 << 20
#: Bytes of a word that make a feature: beginnings, and the word if shorter.  The
#: whole word is a feature too.
BEGINNINGS = (4, 5, 6, 8)
#: Code points of scripts that put no spaces between words: Thai, Lao, Burmese,
#: Khmer, Japanese and Chinese.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x30FF), (0x3400, 0x9FFF),
            (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_UNSPACED_RUN = "([" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in UNSPACED) + "]+)"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_TAGS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
                 np.uint64)
#: An odd number and its inverse modulo 2^64, for hashing words of any length.
_BASE, _INVERSE = (np.uint64(n) for n in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)))


def whole_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes, from running sums; runs may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.full(len(data), _BASE))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers))
    back = np.multiply.accumulate(np.full(len(data), _INVERSE))
    return mix((sums[stops] - sums[starts]) * back[starts])


def spaced(texts: pa.Array) -> pa.Array:
    """Spaces in place of typographic marks and around scripts that have none."""
    if pc.all(pc.string_is_ascii(texts)).as_py() is not False:
        return texts
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
    return pc.replace_substring_regex(texts, _UNSPACED_RUN, r" \1 ")


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xE0)
    a, b, c, d = (data[at + i].astype(np.int32) & m for i, m in enumerate((15, 63, 63, 63)))
    code = np.where(data[at] < 0xF0, a << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d)
    return at[np.any([(code >= low) & (code <= high) for low, high in UNSPACED], axis=0)]


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words of some texts: (features x words) and each word's text.

    Where a script has no spaces, a word begins at every character.
    """
    texts = spaced(pc.utf8_lower(texts))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    data = b"".join(x.as_buffer() for x in texts if len(x.as_buffer())) + bytes(8)
    data = np.frombuffer(data, np.uint8)
    inside = _LETTER[data]
    inside[-8:] = False
    edges = np.diff(inside.view(np.int8), prepend=0)
    # A text's first letter starts a word even where the text before ends in one.
    begins = ends[:-1][ends[:-1] < len(data) - 8]
    starts = np.union1d(np.flatnonzero(edges == 1), begins[inside[begins]])
    stops = np.union1d(np.flatnonzero(edges == -1), begins[inside[begins - 1]])
    more = unspaced_characters(data)
    if len(more):
        starts = np.union1d(starts, more)
        stops = stops[np.searchsorted(stops, starts, side="right")]
    sizes = stops - starts
    head = np.zeros(len(starts), np.uint64)
    for i in range(8):
        head |= np.where(i < sizes, data[np.minimum(starts + i, len(data) - 1)], 0).astype(
            np.uint64) << np.uint64(8 * i)
    masks = [np.uint64(2 ** (8 * n) - 1) for n in BEGINNINGS]
    features = np.stack([*[(head & mask) * tag ^ (tag >> np.uint64(7)) for mask, tag in zip(masks, _TAGS)],
                         whole_words(data, starts, stops)])
    return features, np.searchsorted(ends, starts, side="right")


@dataclass
class ToxicityModel:
    """Known features (sorted) with a weight each, and the score of none."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.features >> np.uint64(44)] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which known features each text has: pairs of text and feature, each once."""
        features, owner = word_features(texts)
        maybe = self._maybe[features >> np.uint64(44)]
        owner = np.broadcast_to(owner, features.shape)[maybe]
        features = features[maybe]
        at = np.minimum(np.searchsorted(self.features, features), max(len(self.features) - 1, 0))
        known = self.features[at] == features if len(self.features) else np.zeros(0, bool)
        pairs = np.unique(owner[known] * np.int64(len(self.features) + 1) + at[known])
        return np.divmod(pairs, len(self.features) + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, at = self.present(texts)
        total = self.bias + np.bincount(owner, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-total))


def _swaps(features: np.ndarray, groups: Sequence[Sequence[str]], owner: np.ndarray,
           at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """What each swap of identity terms changes: features, signs and how many of
    the labelled texts (and one neutral sentence) it changes that way."""
    terms = [t for group in groups for t in group]
    found, word = word_features(pa.array(terms, pa.large_string()))
    place = {terms[w]: np.searchsorted(features, np.unique(found[:, i])) for i, w in enumerate(word)}
    texts_with = {t: 1 + len(set.intersection(*[set(owner[at == f].tolist()) for f in p]))
                  for t, p in place.items()}
    return [(np.concatenate([place[a], place[b]]),
             np.repeat([-1.0, 1.0], [len(place[a]), len(place[b])]), float(texts_with[a]))
            for group in groups for a, b in permutations(group, 2)]


def fit(n_texts: int, owner: np.ndarray, at: np.ndarray, toxic: np.ndarray, n_features: int,
        swaps: list, fairness: float = 1.0, penalty: float = 1e-4, steps: int = 1_000) -> tuple:
    """Logistic regression on present features; ``fairness`` weighs the mean square
    of the score's changes by swaps of identity terms."""
    weights, bias = np.zeros(n_features), 0.0
    speed, drift = np.zeros(n_features), 0.0
    step = 0.5 / max(1.0, fairness)  # a heavier penalty curves the loss more
    if swaps:
        row = np.repeat(np.arange(len(swaps)), [len(s[0]) for s in swaps])
        column, sign = (np.concatenate([s[i] for s in swaps]) for i in (0, 1))
        count = np.array([s[2] for s in swaps])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(bias + np.bincount(owner, weights[at], n_texts)))) - toxic
        slope = np.bincount(at, error[owner], n_features) / n_texts + penalty * weights
        if swaps:
            change = np.bincount(row, sign * weights[column], len(swaps)) * count / count.sum()
            slope += fairness * np.bincount(column, sign * change[row], n_features)
        speed, drift = 0.9 * speed + slope, 0.9 * drift + error.mean()
        weights, bias = weights - step * speed, bias - step * drift
    return weights, float(bias)


def train(labelled: DataFrame, max_texts: int = 16_000, max_features: int = 4_000,
          least_surplus: float = 4.0,
          identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          fairness: float = 1.0) -> ToxicityModel:
    """Fit on about ``max_texts`` whole labelled texts, picked by hash.

    ``labelled`` has doc_id, text and toxic (0 or 1); rows without one of them
    don't count.  The features kept are those most unevenly spread over the
    labels, by ``least_surplus`` standard deviations or more.  Without labelled texts every score is 0.5 at most.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter(
        "doc_id is not null and text is not null and toxic is not null")
    rows = rows.filter(hashed_below("doc_id", sample_rate(rows.count(), max_texts)))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, most=SLICE_BYTES):
                features, owner = word_features(texts)
                owner = np.broadcast_to(owner, features.shape).ravel()
                features = features.ravel()
                # One number per text and feature, to count a feature once per text.
                _, once = np.unique(mix(owner.astype(np.uint64)) ^ features, return_index=True)
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[owner[once]]
                known, where = np.unique(features[once], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known.view(np.int64)),
                     pa.array(np.bincount(where, toxic, len(known)).astype(np.int64)),
                     pa.array(np.bincount(where, 1 - toxic, len(known)).astype(np.int64))],
                    ["feature", "toxic", "clean"])

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    seen = F.col("toxic") + F.col("clean")
    surplus = F.abs(F.col("toxic") - seen * share) / F.sqrt(seen * share * (1 - share) + 1)
    chosen = (rows.mapInArrow(counts, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter(surplus >= least_surplus).orderBy(F.desc(surplus), "feature").limit(max_features)
              .select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64))
    terms = pa.array([t for group in identity_terms for t in group], pa.large_string())
    named = word_features(terms)[0].ravel() if len(terms) else np.zeros(0, np.uint64)
    features = np.union1d(chosen, named)
    empty = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, most=SLICE_BYTES):
                owner, at = empty.present(texts)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(cuts, pa.array(at.astype(np.int32)))],
                    ["toxic", "features"])

    texts = rows.mapInArrow(present, "toxic int, features array<int>").toPandas()
    if texts.empty:
        return empty
    owner = np.repeat(np.arange(len(texts)), texts["features"].map(len))
    at = np.concatenate(texts["features"].to_list()).astype(np.int64)
    swaps = _swaps(features, identity_terms, owner, at)
    weights, bias = fit(len(texts), owner, at, texts["toxic"].to_numpy(float), len(features),
                        swaps, fairness)
    return ToxicityModel(features, weights, bias)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score from 0 to 1 for a text column; a null text scores like an empty one."""
    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *[model.score(t) for _, t in text_slices(batch, most=SLICE_BYTES)]]))

    return scored(F.col(text))
