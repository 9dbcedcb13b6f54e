"""Align the output of two tokenizers into groups of tokens that span the same bytes.

A is a byte-level tokenizer from the ``tokenizers`` library, and is given the text with a leading space. B is a
SentencePiece model, which adds that space itself. Tokens are never empty, so each group ends in exactly one *link*:
the pair of its last A token and last B token. A link is packed into one integer, with the A id in the high bits
and the B id in the low bits.
"""

import json
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from daybook.llm.arrays import (
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
    sum_segments,
)
from daybook.llm.tokenizing import BYTE_SYMBOLS, load_tokenizer
from daybook.llm.word_cache import WordCache

B_BITS = 32

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_SPACE = 0x20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_TOKEN_IDS_TYPE = pa.large_list(pa.int64())


class Alignment(NamedTuple):
    """Per-text alignment results: A and B token counts, links, and token groups as one string per word."""

    n_a: np.ndarray
    n_b: np.ndarray
    links: pa.LargeListArray
    word_groups: pa.LargeListArray

    def groups(self) -> pa.Array:
        """Return the token groups of each text, formatted as ``a1,a2|b1;a3|b2,b3``."""
        return _join_segments(
            self.word_groups.offsets, self.word_groups.values.dictionary_decode(), ";"
        )


class Aligner:
    """Aligns whole texts, caching results per word if neither tokenizer has tokens that cross a word boundary."""

    def __init__(
        self,
        tokenizer_json: str,
        sentencepiece_model: bytes,
        cache_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._a = load_tokenizer(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._cache = WordCache(cache_bytes)

        symbol_to_byte = {
            symbol: bytes([byte]) for byte, symbol in enumerate(BYTE_SYMBOLS)
        }
        a_tokens = (
            self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())
        )
        a_bytes = [
            b"".join(symbol_to_byte.get(symbol) or symbol.encode() for symbol in token)
            for token in a_tokens
        ]
        pieces = self._b.id_to_piece(list(range(self._b.get_piece_size())))
        b_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if self._b.is_byte(i)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
        self._token_bytes = [
            pa.array(vocab, pa.large_binary()) for vocab in (a_bytes, b_bytes)
        ]

        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._wordwise = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and all(token["special"] for token in config["added_tokens"])
            and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align non-null texts. A text gets no tokens if it is empty or fails to round-trip through either tokenizer."""
        words, offsets = self._words(texts)
        aligned_words = self._cache.rows(words.dictionary, self._align_words)
        word_ids, word_counts = words.indices.to_numpy(), np.diff(offsets)
        is_lossless = (
            sum_segments(aligned_words["n_a"].to_numpy()[word_ids] == 0, offsets) == 0
        )
        word_ids, offsets = word_ids[
            np.repeat(is_lossless, word_counts)
        ], lengths_to_offsets(word_counts * is_lossless)

        links = aligned_words["links"].combine_chunks().take(word_ids)
        groups = pa.DictionaryArray.from_arrays(
            word_ids, aligned_words["groups"].combine_chunks()
        )
        return Alignment(
            *(
                sum_segments(aligned_words[column].to_numpy()[word_ids], offsets)
                for column in ("n_a", "n_b")
            ),
            pa.LargeListArray.from_arrays(links.offsets.take(offsets), links.values),
            pa.LargeListArray.from_arrays(offsets, groups),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prefix each text with a space and split it before every space that follows a visible character.

        Returns the dictionary-encoded words and the offset of each text's first word.
        """
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        data, text_starts = flatten_strings(
            pc.binary_join_element_wise(space, texts.cast(pa.large_binary()), empty)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            spaces = np.flatnonzero(data == _SPACE)
            last, second_last, third_last = (
                data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
            )
            # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
            is_boundary[spaces] = (
                (last > _SPACE)
                & (second_last != 0xC2)
                & ((third_last < 0xE1) | (third_last > 0xE3))
            )
            # Don't split off a trailing space: B can't encode it alone, since it adds no space to an empty text.
            is_boundary[text_starts[1:] - 1] = False
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        return build_binary_array(
            data, word_starts
        ).dictionary_encode(), np.searchsorted(word_starts, text_starts)

    def _align_words(self, words: pa.Array) -> pa.Table:
        encoded = self._encode(words)
        flat_ids = [id_lists.flatten().to_numpy() for id_lists in encoded]
        vocab_lengths = (
            pc.binary_length(vocab).to_numpy() for vocab in self._token_bytes
        )
        end_offsets = (
            lengths[ids].cumsum()
            for lengths, ids in zip(vocab_lengths, flat_ids, strict=True)
        )
        _, *group_ends = np.intersect1d(
            *end_offsets, assume_unique=True, return_indices=True
        )
        word_offsets = np.searchsorted(group_ends[0], encoded[0].offsets.to_numpy())
        joined_ids = (
            _join_segments(
                np.append(0, ends + 1), pa.array(ids).cast(pa.large_string()), ","
            )
            for ids, ends in zip(flat_ids, group_ends, strict=True)
        )
        groups = pc.binary_join_element_wise(
            *joined_ids, pa.scalar("|", pa.large_string())
        )
        return pa.table(
            {
                "n_a": encoded[0].value_lengths().cast(pa.int32()),
                "n_b": encoded[1].value_lengths().cast(pa.int32()),
                "links": pa.LargeListArray.from_arrays(
                    word_offsets,
                    flat_ids[0][group_ends[0]] << B_BITS | flat_ids[1][group_ends[1]],
                ),
                "groups": _join_segments(word_offsets, groups, ";"),
            }
        )

    def _encode(self, words: pa.Array) -> list[pa.LargeListArray]:
        """Return the A and B token ids of space-prefixed words. A word gets no ids unless both encodings round-trip."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        batches = [
            texts[start:end]
            for start, end in pairwise(
                [*range(0, len(texts), _WORDS_PER_CALL), len(texts)]
            )
        ]
        a_encodings = chain.from_iterable(
            self._a.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        b_ids = chain.from_iterable(
            self._b.encode([text[1:] for text in batch], num_threads=1)
            for batch in batches
        )
        encoded = [
            pa.array([encoding.ids for encoding in a_encodings], _TOKEN_IDS_TYPE),
            pa.array(list(b_ids), _TOKEN_IDS_TYPE),
        ]
        decoded = (
            _join_segments(ids.offsets, vocab.take(ids.values), b"")
            for ids, vocab in zip(encoded, self._token_bytes, strict=True)
        )
        is_lossless = pc.and_(
            *(pc.equal(decoded_words, words) for decoded_words in decoded)
        )
        return [
            pc.if_else(is_lossless, ids, pa.scalar([], _TOKEN_IDS_TYPE))
            for ids in encoded
        ]


def _join_segments(
    offsets: np.ndarray | pa.Array, parts: pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(separator, parts.type)
    )
