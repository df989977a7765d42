"""Batch text encoding with a `tokenizers` definition, tokenizing each distinct word only once.

A byte-level tokenizer pre-tokenizes text into words before merging bytes. Texts are therefore split at guaranteed
word boundaries, the distinct segments are encoded, and their ids are reassembled. Other tokenizers encode whole texts.
"""

import codecs
import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storelens.llm.arrays import lengths_to_offsets, pack, unpack
from storelens.llm.postings import term_hashes

# Approximate number of words whose token ids are cached per worker, at about 40 bytes each.
WORD_CACHE_SIZE = 1_200_000

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_CHARACTERS = "".join(
    chr(b if b in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)
_MAX_WORD_BYTES = 64
_TEXTS_PER_CALL = 256


class _WordCache:
    """Cache of token ids per word, backed by flat arrays. Lookups search by hash, then check for equality."""

    def __init__(self):
        self._hashes = np.empty(0, np.int64)
        self._places = np.empty(0, np.int32)
        self._words = self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def get(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, or null on a cache miss."""
        if not len(self):
            return pa.nulls(len(segments), pa.binary())
        hashes = term_hashes(segments)
        indices = np.empty(len(segments), np.int32)
        order = np.argsort(hashes)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes.take(order)), mode="clip"
        )
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), segments), indices, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        hashes = term_hashes(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes.take(order))
        self._hashes = np.insert(self._hashes, insert_positions, hashes.take(order))
        self._places = np.insert(self._places, insert_positions, len(self) + order)
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._splits_words = _splits_words(json.loads(definition))
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._splits_words:
            return unpack(self._encode_texts(texts), self.id_type)
        text_bytes, text_offsets = unpack(texts, np.uint8)
        is_boundary = _safe_split_mask(text_bytes)
        for row in self._rows_with_added_tokens(texts):
            is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        # A boundary before a text's last byte may be caused by the first letter of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack(text_bytes, boundaries).dictionary_encode()
        ids, segment_offsets = unpack(
            self._encode_pieces(segments.dictionary).take(segments.indices),
            self.id_type,
        )
        return ids, segment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _rows_with_added_tokens(self, texts: pa.Array) -> list[int]:
        pattern = "|".join(map(re.escape, self._added_tokens))
        return (
            pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()
            if pattern
            else []
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        cached_ids = self._remembered.get(segments)
        misses = np.flatnonzero(cached_ids.is_null())
        is_word = _word_mask(*unpack(segments.take(misses), np.uint8))
        word_ids = self._encode_words(segments.take(misses[is_word]))
        other_ids = self._encode_texts(segments.take(misses[~is_word]))
        if len(self._remembered) < WORD_CACHE_SIZE:
            self._remembered.add(segments.take(misses[is_word]), word_ids)
        indices = np.arange(len(segments))
        indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            segments
        ) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, word_ids, other_ids]).take(indices)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].cast(pa.string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(
                pack(
                    np.fromiter(chain(*ids), self.id_type),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single words by calling the tokenizer's model directly, which is more than twice as fast."""
        word_bytes, offsets = unpack(words, np.uint8)
        byte_level_text = codecs.charmap_decode(word_bytes, "strict", _BYTE_CHARACTERS)[
            0
        ]
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return pack(np.array(ids, self.id_type), id_offsets)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder shared by all tasks in this process, so that they reuse its word cache."""
    return Encoder(definition)


def _splits_words(definition: dict) -> bool:
    """Return whether the tokenizer applies standard byte-level pre-tokenization to unmodified text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_standard and not (
        definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    )


def _letter_byte_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in Latin or basic Cyrillic letters. Other letters do not trigger a split."""
    is_letter = (text_bytes | 0x20) - np.uint8(ord("a")) < 26
    lead_indices = np.flatnonzero(text_bytes - np.uint8(0xC3) <= 0xD1 - 0xC3)
    code_points = (text_bytes[lead_indices].astype(np.uint16) & 0x1F) << 6 | text_bytes[
        lead_indices + 1
    ] & 0x3F
    lead_indices = lead_indices[
        (
            (code_points <= ord("ɏ"))
            & (code_points != ord("×"))
            & (code_points != ord("÷"))
        )
        | (code_points >= ord("Ѐ"))
    ]
    is_letter[lead_indices] = is_letter[lead_indices + 1] = True
    return is_letter


def _safe_split_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between bytes that are guaranteed to start a segment.

    These lie between a letter and a non-letter ASCII character, before a space or line feed that precedes a letter,
    and after such a line feed.
    """
    is_letter = _letter_byte_mask(text_bytes)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    starts_line = (text_bytes[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] = starts_line | (
        is_letter[:-1] & ~is_letter[1:] & (text_bytes[1:] < 0x80)
    )
    is_boundary[:-2] |= starts_line | ((text_bytes[:-1] == ord(" ")) & is_letter[1:])
    return is_boundary


def _word_mask(text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the short segments that contain only letters after an optional leading space."""
    is_word_byte = _letter_byte_mask(text_bytes)
    is_word_byte[offsets[:-1]] |= text_bytes[offsets[:-1]] == ord(" ")
    return np.logical_and.reduceat(is_word_byte, offsets[:-1]) & (
        np.diff(offsets) <= _MAX_WORD_BYTES
    )
