"""Token ids of texts under a byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

CACHED_CHUNKS = 400_000

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that stands for one token of its own, which the file of ranks does not list.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: No token crosses a space that a visible character follows, so texts can be cut there.
_CUT = re.compile(r" (?=\S)")


class ChunkTokens(dict):
    """Token ids of space-led chunks as little-endian 32-bit bytes, kept while there is room."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(" " + chunk)
        if len(chunk) <= 40 and len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The ids of a whole text."""
        if END_OF_TEXT in text:
            return array("I", [END_OF_TEXT_ID]).tobytes().join(map(self.text, text.split(END_OF_TEXT)))
        first, *rest = _CUT.split(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def chunk_tokens(ranks: bytes) -> ChunkTokens:
    return ChunkTokens(ranks)


def shared_ranks(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """The vocabulary file for all executors, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Its size is fixed, whatever the documents.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
