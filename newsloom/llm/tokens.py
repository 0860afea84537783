"""Token ids of many texts, by the tokenizers library.

Words repeat, so each is given to the library once: a text is cut at single
spaces between other characters, where no token of a byte-level or
SentencePiece-style vocabulary can cross, and the ids of the pieces are put
together with numpy.  For byte-level vocabularies most words go to the library
many at a time, which costs less than a call for each.  Texts with other runs of
white space go to the library whole.  The result equals encoding every text whole.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces kept per generation; two generations are held at a time.
CACHE_WORDS = 150_000
# Distinct units given to the model in one string.
UNITS = 128
LITTLE = np.dtype("<u4")
EMPTY = pa.array([], pa.large_binary())
# Pieces that are cut into the model's units here: runs of letters, of digits and of
# marks, and single line ends.  These letters are letters by every Unicode version; an
# apostrophe may belong to the letters after it, so it is left to the library.
_SHOWN = "[!-&(-~À-ÖØ-öø-ȟ]+"
PLAIN = rf"^ ?{_SHOWN}(\n{_SHOWN})*$"
# The kind of each byte of such a piece.
KIND = np.array([4 if b == 10 else 3 if chr(b).isdigit() and b < 128 else 2 if chr(b).isalpha() or b > 127 else 1
                 for b in range(256)], np.uint8)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs with these starts and sizes, one run after the other."""
    # A slice of texts has far fewer than 2^31 tokens.
    ends = np.cumsum(sizes, dtype=np.int32)
    places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
    places += np.repeat(starts.astype(np.int32) - ends + sizes, sizes)
    return places


class WordEncoder:
    """Encodes batches of texts, remembering the ids of frequent words.

    ``encode(pieces)`` gives each piece's ids as little-endian unsigned 32-bit
    numbers, ``encode_whole`` those of texts that can't be cut.  ``marked_start`` says that a
    text's first word is encoded as if a space stood before it.  ``encode_plain``, if
    given, encodes pieces that match :data:`PLAIN`, without remembering them: all ids
    in one array, and how many each piece has.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list[bytes]],
                 encode_whole: Callable[[Sequence[str]], list[bytes]], vocabulary: int,
                 marked_start: bool = False,
                 encode_plain: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] | None = None):
        self._encode, self._marked, self._plain = encode, marked_start, encode_plain
        self._whole = encode_whole
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        #: The smallest type that holds every id of the vocabulary.
        self.id_type = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self._new.get, pieces))
        missing = [i for i, hit in enumerate(found) if hit is None]
        again = [self._old.get(pieces[i]) for i in missing]
        unknown = [pieces[i] for i, hit in zip(missing, again) if hit is None]
        ids = iter(self._encode(unknown))
        for i, hit in zip(missing, again):
            found[i] = self._new[pieces[i]] = next(ids) if hit is None else hit
        if len(self._new) > CACHE_WORDS:
            self._old, self._new = self._new, {}
        return found

    def _pool(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece's ids start and how many they are."""
        plain = np.zeros(len(pieces), bool)
        pools, size = [], np.zeros(len(pieces), np.int32)
        if self._plain:
            plain = pc.match_substring_regex(pieces, PLAIN).to_numpy(zero_copy_only=False)
            ids, size[plain] = self._plain(pieces.filter(pa.array(plain)))
            pools.append(ids)
        found = self._lookup(pieces.filter(pa.array(~plain)).to_pylist())
        size[~plain] = np.fromiter(map(len, found), np.int32, len(found)) // 4
        pools.append(np.frombuffer(b"".join(found), LITTLE))
        order = np.argsort(~plain, kind="stable")
        start = np.empty(len(pieces), np.int32)
        start[order] = np.cumsum(size[order], dtype=np.int32) - size[order]
        return np.concatenate(pools), start, size

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (no null texts) as little-endian unsigned 32-bit numbers."""
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        # A piece that is empty or has white space at an edge touches other white space.
        odd_word = ~pc.match_substring_regex(words, r"(?s)^[!-~](.*[!-~])?$").to_numpy(zero_copy_only=False)
        odd_word[odd_word] = [w != w.strip() or not w for w in words.filter(pa.array(odd_word)).to_pylist()]
        pieces = pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type))
        if not self._marked:
            firsts, where = np.unique(codes[bounds[:-1]], return_inverse=True)
            codes = codes.copy()
            codes[bounds[:-1]] = len(words) + where
            pieces = pa.concat_arrays([pieces, words.take(pa.array(firsts))])
            odd_word = np.concatenate([odd_word, odd_word[firsts]])
        odd = np.logical_or.reduceat(odd_word[codes], bounds[:-1])
        pool, start, size = self._pool(pieces)
        sizes = size[codes]
        ids = pool[runs(start[codes], sizes)]
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        out = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in np.flatnonzero(odd):
            out[i] = np.frombuffer(self._whole([texts[i].as_py()])[0], LITTLE)
        return out


def packed(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_marks() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves,
    the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> WordEncoder:
    """Encoder for a byte-level BPE file; special tokens in a text are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def whole(texts: Sequence[str]) -> list[bytes]:
        return [packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    marks, vocabulary = _byte_marks(), tokenizer.get_vocab()
    shown = np.array([ord(marks[b]) for b in range(256)], LITTLE)
    # 255 is in no text.  If no longer token has it, the model never joins what it parts.
    parted = marks[255] in vocabulary and not any(marks[255] in t for t in vocabulary if len(t) > 1)
    end = vocabulary.get(marks[255])
    units = Tokenizer(tokenizer.model)

    def encode_plain(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(pieces):
            return np.empty(0, LITTLE), np.empty(0, np.int32)
        # Units start with a piece and where the kind of byte changes; a space belongs to what follows.
        # A fresh array, so its buffers begin with its first piece.
        _, offsets, letters = pa.concat_arrays([pieces.cast(pa.large_binary()), EMPTY]).buffers()
        bounds = np.frombuffer(offsets, np.int64)[:len(pieces) + 1]
        data = np.frombuffer(letters, np.uint8)[:bounds[-1]]
        kinds = KIND[data]
        first = np.empty(len(data), bool)
        first[1:] = (kinds[1:] != kinds[:-1]) & (data[:-1] != 32)
        first[bounds[:-1]] = True
        starts = np.flatnonzero(first)
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), letters]).dictionary_encode()
        # Distinct units go to the model many at a time, each with an end mark.
        ended = pc.binary_join_element_wise(coded.dictionary, *pa.array([b"", b"\xff"], pa.large_binary()))
        text = shown[np.frombuffer(ended.buffers()[2], np.uint8)].tobytes().decode("utf-32-le")
        cuts = [*np.frombuffer(ended.buffers()[1], np.int64)[:len(ended):UNITS].tolist(), len(text)]
        found = units.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, LITTLE) for e in found])
        ends = np.flatnonzero(ids == end).astype(np.int32)
        begins = np.concatenate([[0], ends[:-1] + 1])
        codes = coded.indices.to_numpy()
        sizes = (ends - begins)[codes].astype(np.int32)
        return ids[runs(begins[codes], sizes)], np.add.reduceat(sizes, np.searchsorted(starts, bounds[:-1]))

    return WordEncoder(whole, whole, tokenizer.get_vocab_size(), encode_plain=encode_plain if parted else None)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
