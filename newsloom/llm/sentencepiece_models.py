"""SentencePiece models run by the tokenizers library.

The model file (a protocol buffer) is read field by field, and its normaliser,
word marker, piece scores and byte fallback are rebuilt as a tokenizers
pipeline, which encodes batches on several threads.  :func:`parity` compares it
with the sentencepiece library itself.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from newsloom.llm.common import SLICE_BYTES, text_slices
from newsloom.llm.tokens import WordEncoder, packed

MARK = "▁"
# Numbers of the fields that are read, and of the piece types.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        elif kind in (1, 2, 5):
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at:at + size]
            at += size
        else:
            raise ValueError("not a SentencePiece model")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs that make up each piece, best piece first."""
    rank = {piece: i for i, piece in enumerate(scores)}
    pairs = []
    for piece, score in scores.items():
        cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
        cuts = [(a, b) for a, b in cuts if a in rank and b in rank]
        pairs += [(-score, rank[piece], rank[a], rank[b], (a, b)) for a, b in cuts]
    return [pair[-1] for pair in sorted(pairs)]


def build(data: bytes) -> tuple[Tokenizer, bool, bool]:
    """The tokenizers pipeline of a model file.

    Also returns whether a text is encoded as if a space stood before it, and
    whether words can be encoded one by one because no piece crosses them.
    """
    pieces, settings, rules = [], {}, {}
    for field, value in _fields(data):
        if field == PIECE:
            own = dict(_fields(value))
            pieces.append((own[1].decode(), struct.unpack("<f", own[2])[0] if 2 in own else 0.0,
                           own.get(3, NORMAL)))
        elif field == TRAINER:
            settings = dict(_fields(value))
        elif field == NORMALIZER:
            rules = dict(_fields(value))
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = any(p[2] == BYTE for p in pieces)
    if settings.get(3, UNIGRAM) == BPE:
        vocabulary = {p[0]: i for i, p in enumerate(pieces)}
        scores = {p[0]: p[1] for p in pieces if p[2] in (NORMAL, USER_DEFINED)}
        model = models.BPE(vocabulary, _merges(scores), unk_token=pieces[unknown][0], fuse_unk=True,
                           byte_fallback=fallback)
    elif settings.get(3, UNIGRAM) == UNIGRAM:
        # Special pieces never come out of a text, so they get an impossible score.
        scores = [(p[0], p[1] if p[2] in (NORMAL, USER_DEFINED) else -1e6) for p in pieces]
        model = models.Unigram(scores, unknown, fallback)
    else:
        raise ValueError("only BPE and unigram models are supported")
    prefixed, squeezed = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if squeezed:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if prefixed else []
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    separate = not any(re.search(f"[^{MARK}]{MARK}", p[0]) for p in pieces)
    if separate:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + [decoders.Strip(" ", 1, 0)] * prefixed)
    return tokenizer, prefixed, separate and not rules.get(2)


@functools.lru_cache(maxsize=2)
def load(path: str) -> tuple[Tokenizer, WordEncoder | None]:
    """A model file's tokenizer and, where words are separate, its fast encoder."""
    with open(path, "rb") as file:
        tokenizer, prefixed, separate = build(file.read())

    def encode(texts: Sequence[str]) -> list[bytes]:
        return [packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(pieces: Sequence[str]) -> list[bytes]:
        # The normaliser puts the marker where the space was.
        return encode([p[1:] for p in pieces])

    fast = WordEncoder(words, encode, tokenizer.get_vocab_size(), marked_start=True)
    return tokenizer, fast if prefixed and separate else None


def parity(path: str, texts: Sequence[str]) -> list[int]:
    """Positions of the texts that the sentencepiece library encodes otherwise."""
    theirs = sentencepiece.SentencePieceProcessor(model_file=path).encode(list(texts), num_threads=1)
    ours = load(path)[0].encode_batch_fast(list(texts), add_special_tokens=False)
    return [i for i, (a, b) in enumerate(zip(ours, theirs)) if a.ids != b]


@functools.lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """What each token id of a model file stands for in a text, as UTF-8 bytes."""
    tokenizer = load(path)[0]
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                     else p.replace(MARK, " ").encode() for p in pieces], pa.large_binary())


def restored(path: str, texts: pa.Array, ids: pa.ListArray) -> np.ndarray:
    """Whether each list of token ids decodes to its very text.

    Pieces that put together give the text need no decoder; the library decodes all others.
    """
    tokenizer, fast = load(path)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()),
                                                          piece_bytes(path).take(ids.values)),
                            pa.scalar(b"", pa.large_binary()))
    # The decoder takes off the space that such models put before a text.
    wanted = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts.cast(pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    same = pc.equal(joined, wanted).to_numpy(zero_copy_only=False) if fast else np.zeros(len(ids), bool)
    rest = np.flatnonzero(~same)
    back = tokenizer.decode_batch(ids.take(pa.array(rest)).to_pylist(), skip_special_tokens=False)
    same[rest] = [texts[i].as_py() == text for i, text in zip(rest.tolist(), back)]
    return same


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Each document's token ids and whether they decode to its very text.

    Returns doc_id, token_ids, n_tokens and restored.  A null text has no ids
    and counts as an empty one.  Models that normalise their input restore only
    texts that were normal already.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, fast = load(path)
        for batch in batches:
            for part, texts in text_slices(batch, most=SLICE_BYTES // 8):
                ids = fast(texts) if fast else [
                    np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts.to_pylist())]
                cuts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(np.diff(cuts)), pa.array(restored(path, texts, lists))],
                    ["doc_id", "token_ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, token_ids array<int>, n_tokens int, restored boolean")


def decode_ids(ids: DataFrame, path: str, column: str = "token_ids") -> DataFrame:
    """Add ``text``, the text of an array of token ids (null for null)."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        found = load(path)[0].decode_batch([x or [] for x in batch.to_pylist()], skip_special_tokens=False)
        return pa.array([t if ok else None for t, ok in zip(found, batch.is_valid().to_pylist())], pa.string())

    return ids.withColumn("text", decoded(column))
