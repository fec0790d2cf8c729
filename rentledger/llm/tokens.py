"""Encode text into token ids using a byte-level BPE file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from rentledger.llm.arrays import (
    to_binary_array,
    segment_offsets,
    flatten_bytes,
    segment_sums,
)
from rentledger.llm.chunks import Chunks
from rentledger.llm.texts import code_points

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte-to-character mapping of the vocabulary: printable bytes map to themselves, the rest to code points from U+0100.
_PRINTABLE_BYTE_MASK = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
_ALPHABET = np.where(
    _PRINTABLE_BYTE_MASK, np.arange(256), 255 + np.cumsum(~_PRINTABLE_BYTE_MASK)
).astype("<u2")
# This byte never occurs in UTF-8, so a model trained on text has no merges involving it.
_WORD_SEPARATOR = "\xff"
_WORDS_PER_CALL = 64
_CHUNKS_PER_CALL = 256
_MAX_CACHED_CHUNKS = 500_000


def read_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Validate a tokenizer file and return its JSON. ``directory`` defaults to the ``TOKENIZER_DIR`` env variable.

    The JSON is serialised with the tasks, so executors do not need a copy of the file.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_byte_level
        or tokenizer.normalizer
        or any(
            set(" .,") & set(t.content) or t.lstrip or t.rstrip for t in added_tokens
        )
    ):
        raise ValueError(f"{name} is not a plain byte-level tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


class Encoder:
    """Caching encoder that matches the tokenizer's ids with ``add_special_tokens=False``, several times faster.

    A byte-level tokenizer always starts a new token at the space before a word, on both sides of a newline before a
    word, and at a period or comma after a letter. Texts are split into chunks at these boundaries, and only uncached
    chunks are encoded. Plain words skip pre-tokenization and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._gaps = (
            b" "
            if any("\n" in token.content for token in added_tokens.values())
            else b" \n"
        )
        # A whitespace run is not split before an added token, just as at the end of a text.
        self._no_word_leads = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens.values()),
        }
        self._joins_words = _preserves_word_boundaries(self._tokenizer)
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and the token count per text."""
        chunks = Chunks.of(texts, self._cuts)
        encoded_chunks = self._ids_of(chunks.distinct)
        token_ids = [np.zeros(0, np.uint8)]
        token_counts = np.zeros(len(texts), np.int64)
        for text_slice, codes in chunks.in_slices():
            data, byte_lengths = flatten_bytes(encoded_chunks.take(codes))
            token_ids.append(data)
            token_counts[text_slice] = (
                segment_sums(byte_lengths, chunks.counts[text_slice]) // 4
            )
        return np.concatenate(token_ids).view("<u4"), token_counts

    def _cuts(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        is_boundary = self._before_word(data, lengths)
        is_letter = _is_letter_byte(data)
        at_punctuation = is_letter[:-2] & _isin(data[1:-1], b".,") & is_boundary[2:]
        after_newline = is_boundary[:-1] & (data[:-1] == 0x0A) & is_letter[1:]
        is_boundary[1:-1] |= at_punctuation
        is_boundary[1:] |= after_newline
        return is_boundary

    def _before_word(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the space and newline bytes that are known to precede a word in the same string."""
        is_delimiter = _isin(data, self._gaps)
        is_delimiter[:-1] &= (data[1:] > 0x20) & ~_isin(data[1:], self._no_word_leads)
        is_delimiter[np.cumsum(lengths[lengths > 0]) - 1] = False
        return is_delimiter

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, using the cache where possible."""
        # Arrow builds a hash table of the second argument on every call, so keep the cache on the probe side.
        match_indices = pc.index_in(self._chunks, chunks)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        is_word = self._are_words(chunks.take(cache_misses))
        words = chunks.take(cache_misses[is_word])
        non_words = chunks.take(cache_misses[~is_word])
        new_ids = [self._encode_words(words), self._encode_chunks(non_words)]
        inverse_order = np.empty(len(chunks), np.int64)
        inverse_order[
            np.concatenate([cache_hits, cache_misses[is_word], cache_misses[~is_word]])
        ] = np.arange(len(chunks))
        token_ids = pa.concat_arrays(
            [self._ids.filter(match_indices.is_valid()), *new_ids]
        ).take(inverse_order)
        if len(self._chunks) + len(cache_misses) <= _MAX_CACHED_CHUNKS:
            self._chunks = pa.concat_arrays([self._chunks, words, non_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return token_ids

    def _are_words(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks eligible for ``_encode_words``: letters only, with an optional leading space."""
        is_word = pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        # The tokenizer may use an older Unicode version than Arrow, so check that it also treats these as letters.
        letters = "".join(
            map(
                chr, np.flatnonzero(np.bincount(code_points(chunks.filter(is_word))[0]))
            )
        ).lstrip(" ")
        return is_word & (
            self._joins_words
            and len(self._tokenizer.pre_tokenizer.pre_tokenize_str(f"a{letters}")) == 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word by passing batches of separator-terminated words directly to the model."""
        data, lengths = flatten_bytes(words)
        joined = (
            _ALPHABET[np.insert(data, np.cumsum(lengths), ord(_WORD_SEPARATOR))]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = segment_offsets(lengths + 1)[:-1:_WORDS_PER_CALL].tolist()
        token_ids = _ids(
            Tokenizer(self._tokenizer.model),
            (joined[start:end] for start, end in pairwise([*batch_offsets, None])),
        )
        separator_indices = np.flatnonzero(
            token_ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        )
        return to_binary_array(
            np.delete(token_ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, concatenating chunks to reduce the number of tokenizer calls.

        This is safe because the encoding of a delimiter before a word does not depend on the preceding text.
        """
        data, lengths = flatten_bytes(chunks)
        joined = data.tobytes()
        offsets = segment_offsets(lengths)
        can_concat = self._before_word(data, lengths)[offsets[:-1]]
        batch_offsets = offsets[:-1][
            ~can_concat | (np.arange(len(chunks)) % _CHUNKS_PER_CALL == 0)
        ].tolist()
        token_ids = _ids(
            self._tokenizer,
            (
                joined[start:end].decode()
                for start, end in pairwise([*batch_offsets, None])
            ),
        )
        return to_binary_array(
            token_ids,
            np.diff(
                np.searchsorted(segment_offsets(self._token_bytes[token_ids]), offsets)
            ),
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the model encodes separator-joined words to the same ids as tokenizing each word individually."""
    model = tokenizer.model
    return (
        isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if _WORD_SEPARATOR in token]
        == [_WORD_SEPARATOR]
        and not any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _ids(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
    )


def _is_letter_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes known to belong to an ASCII letter or a two-byte Latin or Cyrillic letter."""
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    lead_bytes = data[:-1]
    is_math_symbol = (lead_bytes == 0xC3) & _isin(data[1:], "×÷".encode()[1::2])
    is_two_byte_letter = (
        (lead_bytes >= 0xC3) & (lead_bytes <= 0xCA) | _isin(lead_bytes, (0xD0, 0xD1))
    ) & ~is_math_symbol
    is_letter[:-1] |= is_two_byte_letter
    is_letter[1:] |= is_two_byte_letter
    return is_letter


def _isin(data: np.ndarray, values: Iterable[int]) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))
