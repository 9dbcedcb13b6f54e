"""Detection and masking of personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Strict regex patterns match the standard formats. A character-level BiLSTM-CRF also scans the full text and adds what
they miss: obfuscated addresses, local phone numbers, IPv6 and mistyped card numbers. Both run in the task that scans
the document, so there is no shuffle, and the Python worker returns only the spans.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.arrays import find_run_offsets, split_array_by_bytes
from daybook.llm.personal_examples import generate_labelled_examples
from daybook.llm.personal_patterns import PII_KINDS, find_pattern_spans
from daybook.llm.rows import (
    text_or_empty,
    unpack_row_struct,
    use_small_arrow_batches,
    row_struct,
)
from daybook.llm.span_tagger import Span, SpanTagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learnt": pa.bool_(),
        }
    )
)
# Limits memory use: the model holds a score for every tag of every character in a batch.
_BATCH_BYTES = 1 << 19

SpanFormatter = Callable[[str, list[Span], list[Span]], object]


def fit_personal_data(
    documents: DataFrame, max_documents: int = 1500, max_windows: int = 24_000
) -> SpanTagger:
    """Train a PII tagger on at most ``max_windows`` windows of examples generated from ``max_documents`` texts.

    The examples come from ``generate_labelled_examples``. If hand-labelled spans are available, call
    ``SpanTagger.fit`` on those instead, or on both.
    """
    return SpanTagger.fit(
        generate_labelled_examples(documents, max_documents), PII_KINDS, max_windows
    )


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column listing the PII in each row's ``text``: ``kind``, ``start``, ``end`` and ``learnt``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by kind (email, ip, card, phone, then the
    tagger's other kinds) and start. Pattern matches are returned unchanged, and matches of different kinds may
    overlap. Spans predicted by the tagger are flagged as ``learnt`` and exclude any text covered by a pattern match.

    Null and empty texts have no spans, and long texts are not truncated. Null ids and duplicate rows are preserved,
    and identical texts get identical spans. Other columns are preserved, but an existing ``spans`` column is
    replaced. Empty input gives empty output.
    """
    order = tuple(dict.fromkeys((*PII_KINDS, *tagger.kinds)))
    return _add_detection_column(
        documents, tagger, "spans", partial(_list_spans, order), _SPANS_TYPE
    )


def mask_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Adjacent or overlapping spans are merged and use the first span's placeholder. A null text becomes empty.
    """
    return _add_detection_column(documents, tagger, "text", _mask_spans, pa.string())


def _add_detection_column(
    documents: DataFrame,
    tagger: SpanTagger,
    output_col: str,
    formatter: SpanFormatter,
    output_type: pa.DataType,
) -> DataFrame:
    def iter_results(column: pa.Array) -> Iterator[object]:
        for chunk in split_array_by_bytes(column, _BATCH_BYTES):
            texts = [text.decode(errors="replace") for text in chunk.to_pylist()]
            for text, predicted in zip(texts, tagger.spans(texts), strict=True):
                matched = find_pattern_spans(text)
                yield formatter(
                    text, matched, list(_find_uncovered_spans(text, predicted, matched))
                )

    def detect_pii(column: pa.Array) -> pa.Array:
        return pa.array(list(iter_results(column)), output_type)

    use_small_arrow_batches(documents.sparkSession)
    result = F.arrow_udf(detect_pii, from_arrow_type(output_type))(
        text_or_empty().cast("binary")
    )
    return unpack_row_struct(
        documents.select(row_struct(), result.alias("result")),
        {output_col: F.col("result")},
    )


def _find_uncovered_spans(
    text: str, predicted: list[Span], matched: list[Span]
) -> Iterator[Span]:
    """Yield the parts of predicted spans that lie outside all pattern matches and contain a letter or digit."""
    covered = np.zeros(len(text), bool)
    for _, start, end in matched:
        covered[start:end] = True
    for kind, start, end in predicted:
        run_offsets = (start + find_run_offsets(covered[start:end])).tolist()
        for run_start, run_end in pairwise(run_offsets):
            if not covered[run_start] and any(
                map(str.isalnum, text[run_start:run_end])
            ):
                yield Span(kind, run_start, run_end)


def _list_spans(
    order: tuple[str, ...], text: str, matched: list[Span], learnt: list[Span]
) -> list[tuple]:
    spans = [*((*span, False) for span in matched), *((*span, True) for span in learnt)]
    return sorted(spans, key=lambda span: (order.index(span[0]), span[1]))


def _mask_spans(text: str, matched: list[Span], learnt: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        [*matched, *learnt], key=lambda span: (span.start, -span.end)
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
