"""Compute token ids and counts using a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.text import iter_batch_slices, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine overflows its stack on a million spaces, so long whitespace runs are chunked.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN},}}")


class Tokenizer:
    """Column functions backed by a BPE rank file, loaded from ``$TOKENIZER_DIR`` by default.

    The file is read on the driver and broadcast, so executors do not need a local copy. Null text
    produces no tokens, and special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        ranks = vocab_path.read_bytes()
        self._ranks = spark.sparkContext.broadcast(ranks)
        # The first token id not used by the vocabulary.
        self.end_of_text = len(ranks.splitlines())

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the full text."""
        ranks = self._ranks

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _load_encoding(ranks.value)
            for texts in batches:
                yield pa.array(
                    [len(ids) for ids in _encode(encoding, texts)], pa.int64()
                )

        return count_tokens(to_utf8_bytes(text))

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of the full text."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _load_encoding(ranks.value)
            for texts in batches:
                encoded = (
                    list(_encode(encoding, texts[chunk]))
                    for chunk in iter_batch_slices(texts)
                )
                yield pa.concat_arrays(
                    [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
                )

        return token_ids(to_utf8_bytes(text))


def _load_encoding(rank_bytes: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, rank_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encode(encoding: tiktoken.Encoding, texts: pa.Array) -> Iterator[list[int]]:
    for text in texts:
        chunks = _split_long_whitespace(text.as_py().decode(errors="replace"))
        first, *rest = map(encoding.encode_ordinary, chunks)
        yield list(chain(first, *rest)) if rest else first


def _split_long_whitespace(text: str) -> list[str]:
    runs = (
        _LONG_WHITESPACE_PATTERN.finditer(text)
        if len(text) > _MAX_WHITESPACE_RUN
        else ()
    )
    split_points = [
        offset for run in runs for offset in range(*run.span(), _MAX_WHITESPACE_RUN)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
