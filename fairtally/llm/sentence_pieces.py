"""SentencePiece BPE encoding and decoding, vectorised over flat numpy arrays.

The distinct words in a block of texts are concatenated into one symbol array. Each round finds the lowest-ranked
pair in every word, merges its leftmost occurrence in all words at once and compacts the arrays, until no merges
remain. The sentencepiece library is only used to load and validate the model. No shuffle is required.
"""

import heapq
import itertools
import os
import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame

from fairtally.llm.arrays import (
    RaggedArray,
    change_mask,
    code_points,
    list_values,
    lengths_to_offsets,
    row_ids_at,
    offsets_to_row_ids,
    raw_bytes,
)
from fairtally.llm.frames import (
    apply_blockwise,
    sanitize_text,
    struct_array,
    with_struct_fields,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each merge takes one round, so round-based merging is quadratic in word length.
MAX_ROUND_SYMBOLS = 512
_BLOCK_BYTES = 1 << 21
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_NO_MERGE = np.iinfo(np.int32).max


class PieceModel:
    """A BPE vocabulary with byte fallback, stored as lookup arrays. Its size is fixed by the model file.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.size = processor.get_piece_size()
        self.end_id = processor.eos_id()
        ids = list(range(self.size))
        pieces = processor.id_to_piece(ids)
        self._is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        is_normal = ~(
            self._is_byte | self._is_control | np.array(processor.is_unknown(ids))
        )
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self._index_merges(
            {pieces[id]: id for id in np.flatnonzero(is_normal).tolist()},
            processor.get_score(ids),
        )

        surfaces = [
            piece.replace(_SPACE_MARK, " ").encode() * visible
            for piece, visible in zip(pieces, is_normal.tolist())
        ]
        surfaces[processor.unk_id()] = _UNKNOWN_SURFACE.encode()
        for byte, id in enumerate(self._byte_ids):
            surfaces[id] = bytes([byte])
        self._surfaces = raw_bytes(pa.array(surfaces))
        self._opens_word = is_normal & np.array(
            [piece.startswith(_SPACE_MARK) for piece in pieces]
        )

    def _index_merges(
        self, vocabulary: dict[str, int], scores: Sequence[float]
    ) -> None:
        symbols = {
            char: self.size + ord(char) for piece in vocabulary for char in piece
        } | vocabulary
        merges = [
            (symbols[piece[:split_at]], symbols[piece[split_at:]], id)
            for piece, id in vocabulary.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in symbols and piece[split_at:] in symbols
        ]
        left, right, merged_ids = np.array(merges).T
        # Pieces with equal scores share a rank, so ties are broken by position.
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        self._pairs = pd.Index(_pair_keys(left, right))
        self._ranks = np.append(ranks[merged_ids], _NO_MERGE).astype(np.int32)
        self._products = merged_ids.astype(np.int32)

        char_to_id = {
            ord(piece): id for piece, id in vocabulary.items() if len(piece) == 1
        }
        self._characters, self._character_ids = pd.Index(list(char_to_id)), np.array(
            list(char_to_id.values())
        )
        bigrams = {
            (ord(first), ord(second))
            for piece in vocabulary
            for first, second in itertools.pairwise(piece)
        }
        self._touching = pd.Index(_pair_keys(*np.array(sorted(bigrams)).T))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids, without BOS or EOS ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        chars = code_points(pc.replace_substring(prefixed, _SPACE_MARK, " "))
        is_space = chars.values == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[chars.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = RaggedArray(chars.values, word_offsets).to_binary().dictionary_encode()
        word_bytes = raw_bytes(words.dictionary)
        ids = self._encode_words(
            RaggedArray(word_bytes.values.view(np.uint32), word_bytes.offsets // 4)
        )
        return ids.take(words.indices.to_numpy()).joined(
            np.searchsorted(word_offsets, chars.offsets)
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        chars = np.where(
            words.values == ord(" "), ord(_SPACE_MARK), words.values
        ).astype(np.int64)
        char_indices = self._characters.get_indexer(chars)
        symbols = np.where(
            char_indices >= 0, self._character_ids[char_indices], self.size + chars
        ).astype(np.int32)
        # No merge can cross a character bigram that appears in no piece, so words are split there too.
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = (
            self._touching.get_indexer(_pair_keys(chars[:-1], chars[1:])) < 0
        )
        is_boundary[words.offsets] = True
        segments = RaggedArray(symbols, np.flatnonzero(is_boundary))

        # Each final symbol is stored at the position of its first character, with -1 in its remaining positions.
        merged = np.full(len(symbols), -1, np.int32)
        is_short = segments.lengths <= MAX_ROUND_SYMBOLS
        positions = np.flatnonzero(np.repeat(is_short, segments.lengths))
        merged[positions] = self._merge_in_rounds(
            symbols[positions], segments.lengths[is_short]
        )
        for start, end in zip(
            segments.offsets[:-1][~is_short], segments.offsets[1:][~is_short]
        ):
            merged[start:end] = self._merge_by_heap(symbols[start:end])
        positions = np.flatnonzero(merged >= 0)
        return self._spell_unknown(merged[positions]).joined(
            np.searchsorted(positions, words.offsets)
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merged = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        # Merge table index for each symbol and its successor, or -1 if they cannot be merged.
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            # Pack the position into the low bits so one segmented minimum finds the leftmost lowest-ranked pair.
            best = np.minimum.reduceat(
                _pair_keys(self._ranks[pairs], np.arange(len(pairs))), offsets[:-1]
            )
            active = best >> 32 != _NO_MERGE
            merge_indices = best[active] & 0xFFFFFFFF
            keep_mask = np.repeat(active, lengths)
            finished = np.flatnonzero(~keep_mask)
            merged[positions[finished]] = symbols[finished]

            symbols[merge_indices] = self._products[pairs[merge_indices]]
            keep_mask[merge_indices + 1] = False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            pairs = pairs[remaining]
            positions = positions[remaining]
            lengths = lengths[active] - 1
            merge_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][active]
            for left in (merge_indices - 1, merge_indices):
                pairs[left] = self._find_pairs(
                    symbols[left], symbols.take(left + 1, mode="clip")
                )
        return merged

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Heap-based equivalent of ``_merge_in_rounds`` for very long words, such as a line of a million dashes."""
        symbols, length = word.tolist(), len(word)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = []

        @cache
        def lookup_merge(left: int, right: int) -> tuple[int, int] | None:
            row = (
                self._pairs.get_loc(key)
                if (key := left << 32 | right) in self._pairs
                else None
            )
            return (
                None
                if row is None
                else (int(self._ranks[row]), int(self._products[row]))
            )

        def get_merge_at(pos: int) -> tuple[int, int] | None:
            has_pair = pos >= 0 and symbols[pos] >= 0 and next_pos[pos] < length
            return (
                lookup_merge(symbols[pos], symbols[next_pos[pos]]) if has_pair else None
            )

        def push_candidate(pos: int) -> None:
            if merge := get_merge_at(pos):
                heapq.heappush(heap, merge[0] * length + pos)

        for pos in range(length):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if (merge := get_merge_at(pos)) and merge[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = merge[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right))

    def _spell_unknown(self, symbols: np.ndarray) -> RaggedArray:
        """Map each symbol to token ids, falling back to UTF-8 byte ids for out-of-vocabulary characters."""
        is_unknown = symbols >= self.size
        unknown_chars = (symbols[is_unknown] - self.size).astype("<u4")
        lengths = np.ones(len(symbols), np.int64)
        lengths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(symbols, lengths)
        utf8_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return RaggedArray(ids, lengths_to_offsets(lengths))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        surfaces = self._surfaces.take(ids.values)
        is_control = self._is_control[ids.values]
        # A control id terminates a byte sequence, so the segments between control ids are decoded separately.
        boundaries = np.union1d(ids.offsets, np.flatnonzero(is_control))
        decoded = pa.array(
            map(
                _decode_utf8_lossy, surfaces.joined(boundaries).to_binary().to_pylist()
            ),
            pa.string(),
        )
        texts = (
            raw_bytes(decoded)
            .joined(np.searchsorted(boundaries, ids.offsets))
            .to_binary()
            .cast(pa.string())
        )

        visible_indices = np.flatnonzero(~is_control)
        first_indices = visible_indices[
            change_mask(offsets_to_row_ids(ids.offsets)[visible_indices])
        ]
        has_prefix = np.zeros(len(texts), bool)
        has_prefix[row_ids_at(ids.offsets, first_indices)] = self._opens_word[
            ids.values[first_indices]
        ]
        return pc.if_else(has_prefix, pc.utf8_slice_codeunits(texts, 1), texts)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors do not need the file.

    The model must be BPE with byte fallback, a dummy prefix, no normalisation and no pieces that span words or
    are user-defined. This is validated by encoding a probe text; unsupported models raise ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel(processor)
    probe = "  Ａ\t\U0010fffd  " + "".join(
        processor.id_to_piece(list(range(model.size)))
    )
    if model.encode(pa.array([probe])).values.tolist() != processor.encode(probe):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    return model


def encode_text(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as token ids, matching sentencepiece exactly. Null or empty text gives an empty array."""
    return apply_blockwise(
        lambda texts: model.encode(texts).to_lists(),
        "array<int>",
        sanitize_text(text),
        _BLOCK_BYTES,
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null list is treated as empty, null ids are skipped, and out-of-range ids raise."""
    return apply_blockwise(
        lambda id_lists: model.decode(list_values(id_lists)), "string", ids
    )


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the text's token ``ids``, their count ``n_tokens``, and the text ``decoded`` from them."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return struct_array(
            ids=ids.to_lists(),
            n_tokens=pa.array(ids.lengths),
            decoded=model.decode(ids),
        )

    return apply_blockwise(
        encode_and_decode,
        "ids array<int>, n_tokens long, decoded string",
        sanitize_text(text),
        _BLOCK_BYTES,
    )


def tokenize(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add columns for the token ``ids``, their count ``n_tokens``, and the text ``decoded`` from them.

    ``decoded`` equals the input text, except that null becomes an empty string and U+2581 becomes a space.
    All rows are preserved, including duplicates. Existing columns with any of the three names are overwritten.
    """
    return with_struct_fields(docs, round_trip(text, model))
