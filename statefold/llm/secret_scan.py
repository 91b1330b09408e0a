"""Find and redact credentials in text.

Three base patterns are always reported: ``assign`` (a keyword with its value), ``access`` (an access key) and
``hex`` (a long hexadecimal number). Broader patterns then match values in any credential context, such as a URL's
userinfo or a password with punctuation. These candidates are filtered by guess cost: a value that is hard to guess
is reported as ``credential``, while placeholders such as ``changeme`` or ``xxxxxxxx`` are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statefold.llm.documents import clean_text
from statefold.llm.guess_cost import GuessModel
from statefold.llm.tasks import Columns, with_computed_columns

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
# Maps each base kind to (pattern, capture group of the value, minimum value length).
_BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
_KEYWORDS = "password|passwd|passphrase|passcode|pwd|secret|token|credential|(?:api|access|private)[_-]?key"
# Contexts in which a credential may appear. The last matched group captures the value.
_CONTEXT_PATTERNS = (
    re.compile(
        rf"""(?:{_KEYWORDS})s?["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(rf"--(?:{_KEYWORDS}) +([^\s\"']+)", _IGNORE_CASE_FLAGS),
    re.compile(r"authorization: *(?:bearer|basic) +([\w+/.=~-]+)", _IGNORE_CASE_FLAGS),
    re.compile(r"://[^\s/:@]+:([^\s/@]+)@", _IGNORE_CASE_FLAGS),
)
# Values such as ${NAME}, <name> or [NAME] are placeholders, not actual credentials.
_PLACEHOLDER_PATTERN = re.compile(r"\$?[{<\[(].*[}>\])]\W?|\$[A-Z_]+")
# Every base or context match contains one of these. Prefiltering in Arrow is much faster than matching in Python.
_PREFILTER_PATTERN = (
    rf"(?i:{_KEYWORDS}|authorization:)|AKIA|[0-9a-f]{{24}}|://[^ /:@]+:"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float | None


def scan_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_bits: float = 22.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` and ``redacted`` columns without a shuffle.

    ``secrets`` is an array of ``kind, start, end, guess_bits``, sorted by start and then kind. Positions are
    zero-based code point offsets with an exclusive end. An ``assign`` span includes its keyword. ``guess_bits`` is
    the guess cost of the value alone and is set only for ``assign`` and ``credential`` spans. ``redacted`` is the
    text with each group of overlapping spans replaced by ``mask``. It is null if there are no spans, including when
    the text is null or empty.

    Args:
        words: The attacker's dictionary, most likely word first. It is sent to every task.
        min_bits: Minimum guess cost for a value to be reported as a ``credential``.
    """
    model = GuessModel(words)

    def scan_batch(texts: pa.Array) -> Columns:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).tolist():
            text = texts[row].as_py()
            if spans := find_secrets(text, model, min_bits):
                secrets[row], redacted[row] = spans, _mask_spans(text, spans, mask)
        return {"secrets": secrets, "redacted": redacted}

    schema = "secrets array<struct<kind: string, start: int, end: int, guess_bits: double>>, redacted string"
    return with_computed_columns(docs, clean_text(), scan_batch, schema)


def find_secrets(text: str, model: GuessModel, min_bits: float) -> list[Span]:
    """Return all secret spans in ``text``. Values fully covered by base spans are not reported again."""
    spans, covered = [], bytearray(len(text))
    for kind, (pattern, group, min_length) in _BASE_RULES.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                spans.append(
                    Span(
                        kind,
                        *match.span(),
                        model.guess(match[group]).bits if kind == "assign" else None,
                    )
                )
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for start, end in set(_find_candidate_spans(text)):
        if (
            0 in covered[start:end]
            and (bits := model.guess(text[start:end]).bits) >= min_bits
        ):
            spans.append(Span("credential", start, end, bits))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def read_vocabulary_words(path: str) -> list[str]:
    """Read the whole words from a byte-level BPE vocabulary file, sorted by token id as a proxy for frequency rank."""
    vocabulary = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    # Byte-level BPE vocabularies encode a word's leading space as U+0120.
    return [
        token[1:]
        for token in sorted(vocabulary, key=vocabulary.get)
        if re.fullmatch("Ġ[A-Za-z]{3,}", token)
    ]


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            if not _PLACEHOLDER_PATTERN.fullmatch(match[match.lastindex]):
                yield match.span(match.lastindex)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
