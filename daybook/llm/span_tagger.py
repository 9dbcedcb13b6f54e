"""Character-level span tagging of whole texts with an LSTM-CRF trained on labelled spans.

The LSTM processes a text in batches of overlapping windows. Each character takes its emission scores from the
window whose central region contains it, and a single Viterbi path is then decoded over the whole text. A span can
therefore cross any number of window boundaries, and windows cannot produce conflicting tags.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from daybook.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from daybook.llm.lstm_crf import LstmCrf, viterbi_decode
from daybook.llm.rows import sample_by_hash, text_or_empty
from daybook.scratch import checkpointed

# The vocabulary is padding, one non-ASCII symbol, and this alphabet. Digits map to 0, control characters to line feeds.
_ALPHABET = "\n 0" + ascii_lowercase + punctuation
_PADDING = b"\0"
_BEYOND_ASCII = 1
_SYMBOLS = 2 + len(_ALPHABET)
_ASCII = (
    "".join(map(chr, range(0x80))).lower().translate(str.maketrans(digits, "0" * 10))
)
_BYTE_TO_SYMBOL = bytes(
    [
        *(2 + max(_ALPHABET.find(character), 0) for character in _ASCII),
        *[_BEYOND_ASCII] * 0x80,
    ]
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_TRAINING_WINDOW = 96
_WINDOWS_PER_BATCH = 768
_CERTAINTY_SCORE = 1e4


class Span(NamedTuple):
    """A labelled range of code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    """A span tagger with a few thousand weights.

    Each window scores ``stride`` characters, using ``margin`` characters of context on each side.
    """

    model: LstmCrf
    kinds: tuple[str, ...]
    stride: int = 320
    margin: int = 32

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        kinds: Sequence[str],
        max_windows: int = 24_000,
        hidden_size: int = 12,
        steps: int = 1200,
        seed: int = 0,
    ) -> SpanTagger:
        """Train on ``examples``, each a ``text`` with a list of ``spans`` (``kind``, ``start``, ``end``).

        The training set is bounded: tasks split the examples into 96-character windows, and at most ``max_windows``
        are sampled by hash, half with a span and half without. Spans of other kinds or with a null field are
        ignored, and windows are deduplicated. Without training data, the tagger predicts no spans.
        """
        texts = examples.select(text_or_empty().cast("binary").alias("text"), "spans")
        build_windows = partial(_build_training_windows, kinds=tuple(kinds))
        windows = checkpointed(
            texts.mapInArrow(
                build_windows, "symbols binary, tags binary, tagged boolean"
            )
        )
        positives, negatives = (
            sample_by_hash(windows.where(condition), max_windows // 2)
            for condition in ("tagged", "NOT tagged")
        )
        sample = (
            positives.union(negatives)
            .toArrow()
            .sort_by([("symbols", "ascending"), ("tags", "ascending")])
        )

        model = LstmCrf.untrained(_SYMBOLS, 1 + 2 * len(kinds), hidden_size, seed)
        if len(sample):
            columns = (
                flatten_strings(sample[name].combine_chunks())[0]
                for name in ("symbols", "tags")
            )
            model = model.trained(
                *(column.reshape(-1, _TRAINING_WINDOW).T for column in columns),
                steps,
                seed,
            )
        return cls(model, tuple(kinds))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict ordered, non-overlapping spans for each text. Requires at least one text."""
        # Pad each text by a margin and then to whole windows, so context does not leak between adjacent texts.
        padded = [
            _pad_to_window(_encode_symbols(text) + _PADDING * self.margin, self.stride)
            for text in texts
        ]
        tags = viterbi_decode(
            self._scores(b"".join(padded)), self.model.layers["transitions"]
        )
        # BIO encoding: an odd tag begins a span, and the next even tag continues it.
        boundaries = np.flatnonzero(
            np.append(True, tags[1:] != tags[:-1] + tags[:-1] % 2)
        )
        starts, ends = (
            positions[tags[boundaries[:-1]] > 0]
            for positions in (boundaries[:-1], boundaries[1:])
        )

        text_offsets = lengths_to_offsets(np.array(list(map(len, padded))))
        rows = np.searchsorted(text_offsets, starts, "right") - 1
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        span_records = np.stack(
            [
                rows,
                (tags[starts] - 1) // 2,
                starts - text_offsets[rows],
                ends - text_offsets[rows],
            ],
            axis=1,
        )
        for row, kind_index, start, end in span_records.tolist():
            spans_by_text[row].append(Span(self.kinds[kind_index], start, end))
        return spans_by_text

    def _scores(self, stream: bytes) -> np.ndarray:
        """Return emission scores of shape (tags, positions), taken from the central region of each window."""
        symbols = np.frombuffer(
            _PADDING * self.margin + stream + _PADDING * self.margin, np.uint8
        )
        windows = sliding_window_view(symbols, self.stride + 2 * self.margin)[
            :: self.stride
        ]
        scores = np.empty(
            (1 + 2 * len(self.kinds), len(windows), self.stride), np.float32
        )
        for batch_indices in np.array_split(
            np.arange(len(windows)), -(-len(windows) // _WINDOWS_PER_BATCH)
        ):
            central_scores = self.model.scores(
                windows[batch_indices].T.astype(np.intp, order="C")
            )[self.margin :][: self.stride]
            scores[:, batch_indices[0] : batch_indices[-1] + 1] = (
                central_scores.transpose(1, 2, 0)
            )
        scores = scores.reshape(len(scores), -1)
        scores[0, np.frombuffer(stream, np.uint8) == _PADDING[0]] = _CERTAINTY_SCORE
        return scores


def _encode_symbols(text: str) -> bytes:
    return text.encode().translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES)


def _pad_to_window(symbols: bytes, window_size: int) -> bytes:
    return symbols + _PADDING * (-len(symbols) % window_size)


def _build_training_windows(
    batches: Iterable[pa.RecordBatch], kinds: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    left_padding = SpanTagger.margin
    for batch in split_batches_by_bytes(batches):
        windows = []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            text_symbols = _encode_symbols(text.decode(errors="replace"))
            symbols = _pad_to_window(
                _PADDING * left_padding + text_symbols + _PADDING, _TRAINING_WINDOW
            )
            tags = np.zeros(len(symbols), np.uint8)
            for span in filter(None, spans or ()):
                if (
                    span["kind"] in kinds
                    and span["start"] is not None
                    and span["end"] is not None
                ):
                    span_tags = tags[left_padding : left_padding + len(text_symbols)][
                        max(span["start"], 0) : max(span["end"], 0)
                    ]
                    span_tags[:] = 2 * kinds.index(span["kind"]) + 2
                    span_tags[:1] -= 1
            window_slices = (
                slice(start, start + _TRAINING_WINDOW)
                for start in range(0, len(tags), _TRAINING_WINDOW)
            )
            windows += [
                (symbols[window], tags[window].tobytes(), bool(tags[window].any()))
                for window in window_slices
            ]
        yield pa.record_batch(
            list(map(list, zip(*windows, strict=True))), ["symbols", "tags", "tagged"]
        )
