"""Generation of labelled PII training examples from an unlabelled corpus.

The regex patterns provide weak labels for a sample of the corpus. So that the model generalises beyond the patterns,
words in some passages are replaced with synthetic PII in other formats, or with hard negatives that only resemble PII.
"""

import re
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_lowercase, digits, hexdigits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.personal_patterns import PII_KINDS, find_pattern_spans
from daybook.llm.rows import sample_by_hash, text_or_empty
from daybook.llm.span_tagger import Span

# Placeholders: # is a digit, N a number up to 255, X a hex digit, W a word, S a domain suffix and P a punctuation mark.
_PII_TEMPLATES = {
    "email": (
        *("W@W.S", "W.W@W.S", "W_W##@W.W.S", "W.N@W#.W.S", "W+W@W-W.S", "W.W@W.W"),
        *("W [at] W [dot] S", "W.W(at)W.S", "W[at]W.S", "W.W (at) W (dot) S"),
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N.#.#.N",
        "N[.]N[.]N[.]N",
        "XXXX:XXX:XXXX::XXXX:XXX",
        "XXXX:" * 7 + "XXXX",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "+#-###-###-####",
            "+## # ## ## ## ##",
        ),
        *("(###) ###-####", "###-###-####", "###.###.####"),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "N",
        "####",
        "######",
        "########",
        "N N",
        "N, N, N",
        "N-N",
        "N.#",
        "N.##",
        "#.######",
        "N,###,###",
        "$N.##",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "####-####",
        "##:##",
        "##:##:##",
        "(####)",
        "+N",
        "N%",
        "[N]",
    ),
    *(
        "#.#.",
        "v#.#.#",
        "#.N.#",
        "X" * 8,
        "X" * 32,
        'W = "' + "X" * 40 + '"',
        "XXXXXXXX-XXXX-XXXX-XXXX-" + "X" * 12,
    ),
    *(
        "@W",
        "W.S",
        "www.W.S",
        "https://W.S/W/N",
        "W.W(W)",
        "W_W",
        "W-W",
        "W at W",
        "(W)",
        "[W]",
        "P",
        "PPP",
        "WPW",
    ),
)
_DOMAIN_SUFFIXES = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
)
_CONTEXT_TEMPLATES = (
    *["{}"] * 10,
    "{},",
    "{}.",
    "({})",
    "<{}>",
    '"{}"',
    "{}!!",
    "{}?",
    "{};",
    "{}***",
    "{}$$$",
    "{}&&&",
)
_MAX_PASSAGE_LINES = 8
_SALTED_SHARE = 0.5
_WORDS_PER_ITEM = 5
_PERSONAL_SHARE = 0.55

_EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_labelled_examples(
    documents: DataFrame, max_documents: int = 1500
) -> DataFrame:
    """Return passages (``text``) and their PII ``spans`` from at most ``max_documents`` distinct texts sampled by hash.

    Card numbers are labelled regardless of their checksum, since a mistyped number is still personal data.
    """
    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    return sample_by_hash(texts, max_documents).mapInArrow(
        _generate_example_batches, _EXAMPLES_SCHEMA
    )


def _generate_example_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch["text"].to_pylist():
            # Vary the passage length: short passages give the model many text boundaries, longer ones line breaks.
            rng, lines = Random(text), text.decode(errors="replace").split("\n")
            lines_per_passage = rng.randint(1, _MAX_PASSAGE_LINES)
            passages = (
                "\n".join(lines[start : start + lines_per_passage])
                for start in range(0, len(lines), lines_per_passage)
            )
            texts, spans = zip(
                *(_inject_labelled_spans(passage, rng) for passage in passages),
                strict=True
            )
            yield pa.record_batch(
                {
                    "text": pa.array(texts, pa.string()),
                    "spans": pa.array(spans, _SPANS_TYPE),
                }
            )


def _inject_labelled_spans(passage: str, rng: Random) -> tuple[str, list[Span]]:
    spans = find_pattern_spans(passage, checksums=False)
    if spans or rng.random() > _SALTED_SHARE:
        return passage, spans
    vocabulary = re.findall(r"[^\W\d_]{2,12}", passage) or list(_DOMAIN_SUFFIXES)
    parts, offset = [], 0
    for word, whitespace in re.findall(r"(\S+)(\s*)", passage):
        if rng.randrange(_WORDS_PER_ITEM) == 0:
            kind = rng.choice(PII_KINDS) if rng.random() < _PERSONAL_SHARE else None
            value = _render_template(
                rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)),
                vocabulary,
                rng,
            )
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
            word = prefix + value + suffix
            if kind:
                spans.append(
                    Span(kind, offset + len(prefix), offset + len(prefix) + len(value))
                )
        parts.append(word + whitespace)
        offset += len(parts[-1])
    return "".join(parts), spans


def _render_template(template: str, vocabulary: list[str], rng: Random) -> str:
    def random_word() -> str:
        return rng.choice(
            [
                rng.choice(vocabulary),
                "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
            ]
        )

    placeholder_values = {
        "#": digits,
        "N": range(256),
        "X": hexdigits[:16],
        "S": _DOMAIN_SUFFIXES,
        "P": punctuation,
    }
    return "".join(
        (
            random_word()
            if char == "W"
            else str(rng.choice(placeholder_values.get(char, char)))
        )
        for char in template
    )
