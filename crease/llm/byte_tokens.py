"""Byte-level BPE: texts to token ids and back, by the ranks of a local vocabulary file.

The vocabulary's split pattern cuts a text into pieces that are merged separately. A long text is first cut
where the pattern is bound to end a piece whatever surrounds it, so that no call has to hold the whole text
and its ids as Python objects. Decoding joins the tokens' bytes, so it gives back any text exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are cut before merging, as the vocabularies were built with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A piece always ends before white space that follows something else, and after a letter before punctuation.
# The letters are those of ASCII and of scripts that do without spaces.
SAFE_END = re.compile(r"\S(?=[ \t\r\n])|[A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[!-/:-@\[-`{-~、。！，？])")

PART_CHARS, PART_IDS = 500_000, 200_000


def parts(text: str, size: int = PART_CHARS, end: re.Pattern[str] = SAFE_END) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters; a part is longer where no safe end comes earlier."""
    first = 0
    while len(text) - first > size:
        found = end.search(text, first + size - 1)
        if not found:
            break
        yield text[first:found.end()]
        first = found.end()
    yield text[first:]


@cache
def encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The vocabulary of a rank file (a token in base64 and its rank on each line), read once in each process."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(ranks_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text; the names of special tokens are ordinary text."""
    ids = [np.array(vocabulary.encode_ordinary(part), np.int32) for part in parts(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def decode(ids: np.ndarray, vocabulary: tiktoken.Encoding) -> bytes:
    return b"".join(vocabulary.decode_bytes(ids[i:i + PART_IDS].tolist()) for i in range(0, len(ids), PART_IDS))


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of 32-bit integers for each array."""
    borders = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate([*arrays, np.empty(0, np.int32)]), pa.int32()))


def with_token_ids(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Every row of ``documents`` with the ids of its whole ``text`` as ``token_ids``.

    A null or empty text has no ids. Repeated rows stay; no rows give none. A column named ``token_ids`` is
    replaced, all others are kept.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks_path, pattern)
        for texts in batches:
            yield lists([encode(text.as_py() or "", vocabulary) for text in texts])

    return documents.withColumn("token_ids", ids("text"))


def with_decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Every row of ``tokens`` with the bytes that its ``token_ids`` stand for as ``decoded``.

    Bytes, not text: a list of ids may end within a character. No ids, or null, give no bytes; an id that the
    vocabulary lacks is an error. A column named ``decoded`` is replaced.
    """

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoding(ranks_path)
        for rows in batches:
            yield pa.array([decode(row.values.to_numpy(), vocabulary) if row.is_valid else b"" for row in rows], pa.binary())

    return tokens.withColumn("decoded", content("token_ids"))
