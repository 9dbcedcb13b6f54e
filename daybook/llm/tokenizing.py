"""Tokenize documents and split their token ids into pieces of bounded length."""

import codecs
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from daybook.llm.arrays import (
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
    split_batches_by_bytes,
    split_array_by_bytes,
)
from daybook.llm.rows import text_or_empty, use_small_arrow_batches
from daybook.llm.word_cache import WordCache
from daybook.llm.words import Words
from daybook.llm.workers import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES, _CACHE_BYTES = 1 << 20, 24 << 20
_PIECES_PER_BATCH = 1024
_WORDS_PER_CALL = 256

# Latin and Cyrillic letters that are unchanged by NFC in any order and lower-case independently of context.
_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x400, 0x460)]))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:punct:]]*$"

# The byte-to-character mapping used by byte-level vocabularies.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(0x100)
)
_SYMBOLS_AND_SPACE = BYTE_SYMBOLS.replace(BYTE_SYMBOLS[0x20], " ")

# Settings of lower-casing tokenizers that drop whitespace, and therefore encode each word independently of context.
_WORD_LEVEL_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` ids; the last may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). ``tokenizer_file`` is in the ``tokenizers`` library's format. It is read on the driver
    and broadcast, since the vocabulary does not grow with the data. Each Python worker loads it once and caches
    the ids of frequent words, using at most 24 MB.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Null ids and duplicate rows
    are encoded like any other row. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a piece must hold at least one token")
    use_small_arrow_batches(documents.sparkSession)
    get_encoder = cache_per_worker(
        documents.sparkSession,
        partial(Encoder, Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    packed_end_id = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share the system allocator with NumPy and the tokenizer, so each can reuse memory freed by the others.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in split_batches_by_bytes(batches, size=_BATCH_BYTES):
            pieces = (
                (row, piece_index, ids[offset : offset + piece_bytes])
                for row, ids in enumerate(
                    ids + packed_end_id for ids in get_encoder().encode(batch["text"])
                )
                for piece_index, offset in enumerate(range(0, len(ids), piece_bytes))
            )
            while piece_batch := list(islice(pieces, _PIECES_PER_BATCH)):
                rows, piece_indices, packed_ids = zip(*piece_batch, strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(rows)),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "start": np.array(piece_indices) * capacity,
                        "length": [
                            len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed_ids
                        ],
                        "ids": pa.array(packed_ids, pa.binary()),
                    }
                )

    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Produces the same ids as the tokenizer, encoding and caching individual words when its settings allow."""

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._cache = WordCache(cache_bytes)
        settings = json.loads(definition)
        suffix = settings["model"].get("end_of_word_suffix")
        added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._wordwise = (
            bool(suffix)
            and all(
                settings[name] == value for name, value in _WORD_LEVEL_SETTINGS.items()
            )
            and all(
                token[0] + token[-1] == "<>" and token.split() == [token]
                for token in added_tokens
            )
        )
        if self._wordwise:
            self._final_ids = np.array(
                [
                    i
                    for token, i in settings["model"]["vocab"].items()
                    if token.endswith(suffix)
                ]
            )
            self._merges_only = Tokenizer(self._tokenizer.model)
            self._merges_only.pre_tokenizer = WhitespaceSplit()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. Texts must be non-null."""
        chunks = split_array_by_bytes(texts)
        if not self._wordwise:
            yield from chain.from_iterable(
                self._encode_whole(chunk).to_pylist() for chunk in chunks
            )
            return
        for words in map(Words, chunks):
            encoded = self._cache.rows(words.vocabulary, self._encode_words)[
                "ids"
            ].combine_chunks()
            data, offsets = flatten_strings(encoded.take(words.ids))
            yield from (
                data[start:end].tobytes()
                for start, end in pairwise(offsets[words.bounds].tolist())
            )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        """Encode words, handling the letters and trailing punctuation of plain words separately.

        The pre-tokenizer splits them apart anyway, and both parts recur in other words, so they can be deduplicated.
        """
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_words = words.filter(is_plain).view(pa.large_string())
        letter_ids = _encode_distinct(
            self._encode_letters,
            pc.utf8_lower(pc.ascii_rtrim(plain_words, punctuation)),
        )
        punctuation_ids = _encode_distinct(
            self._encode_whole, pc.utf8_ltrim(plain_words, _LETTERS)
        )
        plain_ids = pc.binary_join_element_wise(
            letter_ids, punctuation_ids, pa.scalar(b"", pa.large_binary())
        )
        original_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.table(
            {
                "ids": pa.concat_arrays(
                    [plain_ids, self._encode_whole(words.filter(~is_plain))]
                ).take(original_order)
            }
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encoded = [
            encoding.ids
            for batch in _iter_word_batches(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in batch],
                add_special_tokens=False,
            )
        ]
        offsets = lengths_to_offsets(
            np.array([len(ids) * TOKEN_ID_DTYPE.itemsize for ids in encoded], np.int64)
        )
        return build_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), offsets
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode words of lower-case letters using only the BPE merges.

        The normalizer and splitter leave such words unchanged, and each ends in exactly one end-of-word token.
        """
        lines = (
            codecs.charmap_decode(b" ".join(batch), "strict", _SYMBOLS_AND_SPACE)[0]
            for batch in _iter_word_batches(words)
        )
        encodings = (
            self._merges_only.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        word_ends = np.flatnonzero(np.isin(ids, self._final_ids, kind="table")) + 1
        return build_binary_array(
            ids, np.append(0, word_ends * TOKEN_ID_DTYPE.itemsize)
        )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    distinct = texts.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _iter_word_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    return (
        values[start : start + _WORDS_PER_CALL]
        for start in range(0, len(values), _WORDS_PER_CALL)
    )
