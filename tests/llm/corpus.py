"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql.functions import lit

from tests.support import plain
from tests.support.samples import frame

WORD_PATTERN = re.compile("[^ \t-\r]+")

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n",
    "one",
    "ONE",
    "  two  spaces  ",
    "caf\xe9 café İstanbul Kelvin \xa0   \x1c \x85",
    "\U0001f600 日本語 ▁mark▁▁ \x00\x01 <s> <0x41> <|endoftext|>, it's",
]
_SYLLABLES = (
    "an ber co de fi gu ha ist jo ka le mo nu or pe qui ra so tion u ve wa".split()
)


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark, rows, conflicting_columns=()):
    """Build ``doc_id, text`` in three partitions, plus ``conflicting_columns``, each filled with its own name."""
    docs_df = frame(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select("*", *(lit(name).alias(name) for name in conflicting_columns))


def ascii_lower(text):
    return text.encode().lower().decode()


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def reference_connected_components(nodes, edges):
    return plain.strongly_connected_components(
        nodes, [(src, "", dst) for edge in edges for src, dst in (edge, edge[::-1])]
    )
