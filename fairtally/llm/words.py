"""Split a batch of texts into words without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairtally.llm.arrays import SPACE, raw_bytes

WHITE_SPACE = rb"[\x09-\x0D\x20]"
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, *, lower_case: bool) -> bytes:
    """Build a byte table that maps ASCII characters matching ``separators`` to spaces, and optionally A-Z to a-z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower_case else table)


class Words(NamedTuple):
    """The words of several texts as one byte string, with one space before and after each word.

    Word ``i`` lies between the spaces at ``gaps[i]`` and ``gaps[i + 1]``. Text ``t`` has the words
    ``offsets[t]`` up to ``offsets[t + 1]``. Eight zero bytes of padding follow the last space.
    """

    data: bytes
    gaps: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def load(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) at each of ``positions`` as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[positions] & _LOW_BYTES[np.minimum(sizes, 8)]

    def phrases(
        self, word_starts: np.ndarray, word_ends: np.ndarray, *, closed: bool = False
    ) -> list[bytes]:
        """Return words ``word_starts[i]`` up to ``word_ends[i]``, space-joined, with a trailing space if ``closed``."""
        data = self.data
        starts = self.gaps[word_starts] + 1
        stops = self.gaps[word_ends] + closed
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split ``texts``, which must not contain nulls, into words using a table from ``build_translation_table``."""
    terminated = raw_bytes(pc.binary_join_element_wise(texts, "", " "))
    translated = np.frombuffer(terminated.values.tobytes().translate(table), np.uint8)
    in_word = translated != SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    data = b" " + translated[in_word | is_word_end].tobytes() + bytes(8)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE)
    return Words(
        data, gaps, np.searchsorted(np.flatnonzero(is_word_end), terminated.offsets)
    )
