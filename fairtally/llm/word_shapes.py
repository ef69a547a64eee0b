"""Vectorized tokenization and word-shape features for a batch of texts.

A token is a run of letters, a run of digits, or any other single non-whitespace character. Its shape encodes the
letter case, the number of digits or the character itself, and whether whitespace precedes it. Years, numbers that
fit in a byte and a few groups of cue words have dedicated shapes.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairtally.llm.arrays import code_points

FEATURE_BITS = 18
# Words that spell out punctuation, end a domain name, only occur in prose, or introduce a type of value. Each group
# has its own shape.
CUE_WORDS = {
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov info io co uk de fr",
    "determiner": "the an this that each every one my your his her its our their",
    "email": "mail email write contact",
    "ip": "ip host server address",
    "card": "card visa amex",
    "phone": "tel fax call phone ring dial mobile cell",
    "reference": "id order ref isbn task ticket serial invoice batch build item sku parcel job",
    "version": "v version release",
}

_SPACE, _LINE_BREAK, _LETTER, _DIGIT, _MARK = range(5)
_EDGE, _LOWER, _CAPITALISED, _UPPER, _LONE_LETTER, _OTHER_MARK, _OCTET, _YEAR = range(8)
_DIGITS = 8
_ZERO_LED = 32
_ASCII_MARKS = 64
_CUES = 192
_MAX_DIGITS, _MAX_CUE_LETTERS = 20, 7
_MULTIPLIER = np.uint32(0x9E3779B1)
# Relative offsets of the tokens whose shapes form each feature. Templates with a gap capture non-adjacent cue words.
_TEMPLATES = (
    (0,),
    (-1, 0),
    (-2, 0),
    (-3, 0),
    (0, 1),
    (-1, 0, 1),
    (-2, -1, 0),
    (0, 1, 2),
    (-4, -3, -2, -1, 0),
    (0, 1, 2, 3, 4),
)
_CONTEXT_RADIUS = 4


def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    return (
        _DIGIT
        if re.fullmatch("[0-9]", character)
        else _LETTER if character.isalpha() else _MARK
    )


_CLASSES = np.array(
    [_character_class(chr(point)) for point in range(1 << 16)], np.uint8
)
_IS_UPPER = np.array([chr(point).isupper() for point in range(1 << 16)])
_CUE_KEYS, _CUE_GROUPS = np.array(
    sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, words in enumerate(CUE_WORDS.values())
        for word in words.split()
    )
).T


class Tokens(NamedTuple):
    """Code-point ranges of the tokens in concatenated texts, with a line break after each text.

    Text ``t`` starts at code point ``text_offsets[t]``, and line ``n`` at token ``line_offsets[n]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    text_offsets: np.ndarray
    line_offsets: np.ndarray

    def features(self) -> np.ndarray:
        """Return one row of hashed feature indices per template. Features never cross line boundaries."""
        line_ids = np.repeat(
            np.arange(len(self.line_offsets) - 1), np.diff(self.line_offsets)
        )
        positions = np.arange(len(self.shapes)) + _CONTEXT_RADIUS * line_ids
        padded = np.full(
            len(self.shapes) + _CONTEXT_RADIUS * (len(self.line_offsets) + 1),
            _EDGE,
            np.uint32,
        )
        padded[positions + _CONTEXT_RADIUS] = self.shapes
        size = len(padded) - 2 * _CONTEXT_RADIUS
        features = np.empty((len(_TEMPLATES), len(positions)), np.intp)
        for template_idx, template in enumerate(_TEMPLATES):
            hashes = np.full(size, template_idx + 1 << 16, np.uint32)
            for offset in template:
                hashes += padded[_CONTEXT_RADIUS + offset :][:size]
                hashes *= _MULTIPLIER
            features[template_idx] = hashes[positions] >> np.uint32(32 - FEATURE_BITS)
        return features


def tokenize(texts: pa.Array) -> Tokens:
    points, text_offsets = code_points(pc.binary_join_element_wise(texts, "", "\n"))
    classes = _CLASSES.take(points, mode="clip")
    is_boundary = (classes != np.roll(classes, 1)) | (classes == _MARK)
    starts = np.flatnonzero(is_boundary & (classes > _LINE_BREAK))
    ends = np.flatnonzero(is_boundary & (np.roll(classes, 1) > _LINE_BREAK))
    line_offsets = np.union1d(
        [0], np.searchsorted(starts, np.flatnonzero(classes == _LINE_BREAK))
    )

    token_classes = classes[starts]
    sizes = ends - starts
    shapes = np.where(points[starts] < 128, _ASCII_MARKS + points[starts], _OTHER_MARK)
    word_idx = np.flatnonzero(token_classes == _LETTER)
    number_idx = np.flatnonzero(token_classes == _DIGIT)
    shapes[word_idx] = _word_shapes(points, starts[word_idx], sizes[word_idx])
    shapes[number_idx] = _number_shapes(points, starts[number_idx], sizes[number_idx])
    return Tokens(
        starts,
        ends,
        2 * shapes + (classes[starts - 1] <= _LINE_BREAK),
        text_offsets,
        line_offsets,
    )


def _word_shapes(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first_is_upper, last_is_upper = (
        _IS_UPPER.take(points[positions], mode="clip")
        for positions in (starts, starts + sizes - 1)
    )
    shapes = np.where(
        sizes == 1,
        _LONE_LETTER,
        _LOWER + first_is_upper + (first_is_upper & last_is_upper).view(np.int8),
    )
    short_idx = np.flatnonzero(sizes <= _MAX_CUE_LETTERS)
    starts, sizes, keys = (
        starts[short_idx],
        sizes[short_idx],
        np.zeros(len(short_idx), np.int64),
    )
    for offset in range(_MAX_CUE_LETTERS):
        keys |= (
            np.minimum(points.take(starts + offset, mode="clip") | 0x20, 0xFF).astype(
                np.int64
            )
            << 8 * offset
        )
    keys &= (1 << 8 * sizes) - 1
    cue_idx = np.flatnonzero(np.isin(keys, _CUE_KEYS))
    shapes[short_idx[cue_idx]] = (
        _CUES + _CUE_GROUPS[np.searchsorted(_CUE_KEYS, keys[cue_idx])]
    )
    return shapes


def _number_shapes(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    digits = points.take(starts[:, None] + np.arange(3), mode="clip").astype(
        np.int64
    ) - ord("0")
    shapes = np.where(digits[:, 0] == 0, _ZERO_LED, _DIGITS) + np.minimum(
        sizes, _MAX_DIGITS
    )
    shapes[(sizes == 4) & np.isin(digits[:, :2] @ [10, 1], (19, 20))] = _YEAR
    return np.where(
        (sizes == 3) & (digits[:, 0] > 0) & (digits @ [100, 10, 1] <= 255),
        _OCTET,
        shapes,
    )
