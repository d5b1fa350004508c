"""Byte-level BPE: encode texts to token ids and decode ids to the exact bytes.

The vocabulary is a rank file (one base64 token and its rank a line), given by path and
read once on Spark's driver; its bytes travel to the tasks with the function, so
executors need no copy of the file.

Long texts are encoded piece by piece. A piece ends between a letter or digit and a
space or line feed: no match of the split pattern crosses such a place and none looks
back over it, so the ids equal those of the whole text. Text that has no such place
stays in one piece. Very long runs of white space overflow the library's pattern matcher;
they are one match of the pattern (without the last character, if text follows), so they
go to the library as such, past the matcher.

Defined cases: a null or empty text has no tokens; null ids decode to no bytes. Output
columns replace columns of the same name; all other columns and rows stay as they are.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.llm.batches import bound_arrow_batches

#: The pattern that the rank files were built with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
LONG_BLANK = 10_000
_SAFE_END = re.compile(r"[^\W_](?=[ \n])")
#: Unicode's white space, as the library's matcher knows it.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each Python worker."""
    merges = {base64.b64decode(token): int(rank)
              for token, rank in (line.split() for line in ranks.splitlines() if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={})


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe places, each at or after ``most`` characters from the last."""
    begin = 0
    while len(text) - begin > most:
        end = _SAFE_END.search(text, begin + most - 1)
        if not end:
            break
        yield text[begin:end.end()]
        begin = end.end()
    yield text[begin:]


def encode_text(text: str, tokenizer: tiktoken.Encoding, most: int = PIECE_CHARS) -> np.ndarray:
    """The ids of a whole text, as the library gives them for a text of any length."""
    found, begin = [], 0
    for run in _BLANKS.finditer(text) if len(text) >= LONG_BLANK else ():
        end = run.end() - (run.end() < len(text))
        found += [tokenizer.encode_to_numpy(piece, disallowed_special=())
                  for piece in pieces(text[begin:run.start()], most)]
        found.append(tokenizer._encode_single_piece(text[run.start():end]))
        begin = end
    found += [tokenizer.encode_to_numpy(piece, disallowed_special=())
              for piece in pieces(text[begin:], most)]
    return found[0] if len(found) == 1 else np.concatenate(found).astype(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``."""
    bound_arrow_batches(df.sparkSession)
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(ranks)
        for batch in batches:
            yield _lists([encode_text(x.as_py() or "", tokenizer) for x in batch])

    return df.withColumn(out, ids(F.col(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; they need not be valid UTF-8."""
    bound_arrow_batches(df.sparkSession)
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(ranks)
        for batch in batches:
            yield pa.array([tokenizer.decode_bytes(x.values.to_pylist()) if x.is_valid else b""
                            for x in batch], pa.binary())

    return df.withColumn(out, raw(F.col(ids)))
