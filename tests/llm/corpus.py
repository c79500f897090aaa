"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from breachlake.llm.vocabularies import vocabulary_path
from breachlake.operators.frames import create_literal_table

Row = tuple[int | None, str | None]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü the ing er an".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words \n\n",
    "It's <|endoftext|> they'll  <|startoftext|>x<s></s> <unk> <0x0A>",
    "▁marked ▁ ▁▁text▁ here",
    "no\u00a0break \u00a0 wide\u3000space \u2028 next\x85line \x1c \x00nul",
    "e\u0301 \u0301 ΣΟΦΟΣ İstanbul ﬁn ß 漢字かな 한글 😀👍🏽 \ufffd",
    "a;\r\nb {\r\n\r\n  c}\n\n\nD 12345 6,7.8 x'T 'Re",
    "x" * 3000,
]


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_rows(long_doc_words: int = 20_000) -> list[Row]:
    """Build rows with edge-case, typical and very long texts, plus a duplicate row, a duplicate id and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, long_doc_words),
        *(generate_prose(seed, 5 + 17 * seed) for seed in range(1, 25)),
    ]
    rows: list[Row] = list(enumerate(texts, -3))
    return [
        *rows,
        rows[20],
        (rows[21][0], generate_prose(99, 40)),
        (None, generate_prose(98, 30)),
        (None, None),
        (2**62, generate_prose(97, 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_literal_table(
        spark, rows, "doc_id long, text string" + extra_schema
    ).coalesce(2)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the tokenizer library."""
    if vocabulary.endswith(".model"):
        return _load_tokenizer(vocabulary).encode(text or "")
    return _load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _load_tokenizer(vocabulary: str) -> SentencePieceProcessor | Tokenizer:
    path = vocabulary_path(vocabulary)
    return (
        SentencePieceProcessor(model_file=path)
        if path.endswith(".model")
        else Tokenizer.from_file(path)
    )
