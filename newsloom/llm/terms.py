"""Cutting texts into terms with numpy, on their UTF-8 bytes.

A term is a maximal run of letters, digits if asked for, and any characters
beyond ASCII.  Only A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _kinds(digits: bool) -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    upper, lower = (code >= 65) & (code <= 90), (code >= 97) & (code <= 122)
    number = (code >= 48) & (code <= 57)
    return upper | lower | (code >= 128) | (number & digits), (code + 32 * upper).astype(np.uint8)


_KINDS = {digits: _kinds(digits) for digits in (False, True)}


def cut_terms(texts: pa.LargeStringArray, digits: bool) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The terms of all texts in order, and the position of each term's text."""
    inside_of, lower = _KINDS[digits]
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw else np.empty(0, np.uint8)
    ends = ends - ends[0]
    inside = inside_of[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[1:-1][ends[1:-1] < len(data)]
    first[borders] = inside[borders]  # a term never runs on into the next text
    starts = np.flatnonzero(first)
    kept = lower[data[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return terms, np.searchsorted(ends, starts, side="right") - 1
