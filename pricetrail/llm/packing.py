"""Packing token sequences by first-fit decreasing.

Documents are dealt at random into groups of bounded size; each group packs
its pieces on its own, longest first, each into the first sequence that has
room.  A tournament tree over the sequences' free tokens finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetrail.settings import checkpoint_root

CAPACITY = 1024
GROUP_DOCUMENTS = 8192
END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"\s\s")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class TokenBytes(dict):
    """The ids of a text as little-endian 32-bit integers.

    The vocabulary never joins a space to what precedes it, so the ids of a
    text are those of its words (each with the space before it) in a row, and
    words seen before are looked up.  Texts with runs of white space, which do
    join, are encoded whole.  The fast codec refuses very long runs of white space;
    such texts go to a slower one with the same vocabulary (the ``.json`` file beside
    ``ranks_file``).
    """

    def __init__(self, ranks_file: str, most_words: int = 400_000):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks_file, self.most_words = ranks_file, most_words
        self.codec = tiktoken.Encoding(
            os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT
        )

    @cached_property
    def slow_codec(self) -> Tokenizer:
        return Tokenizer.from_file(f"{os.path.splitext(self.ranks_file)[0]}.json")

    def whole(self, text: str) -> bytes:
        try:
            ids = self.codec.encode(text, allowed_special="all")
        except ValueError:
            ids = self.slow_codec.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(word)
        if len(self) >= self.most_words:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


_codecs: dict[str, TokenBytes] = {}


def token_bytes(ranks_file: str) -> TokenBytes:
    """The codec of a vocabulary file, loaded once per Python worker."""
    if ranks_file not in _codecs:
        _codecs[ranks_file] = TokenBytes(ranks_file)
    return _codecs[ranks_file]


def pieces_of(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of ``capacity``;
    the last piece takes what is left.  A null text is empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = token_bytes(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = codec.of(text or "") + bytes(4)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; no length may exceed ``capacity``.

    ``room`` is a tournament tree: its leaves are the bins' free places and
    every inner node holds the larger of its two children.  Going left
    wherever the left child has room finds the first bin that fits.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(
    docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, group_documents: int = GROUP_DOCUMENTS
) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its place in a sequence.

    ``sequence_id`` is the group's number times 2^32 plus the sequence's
    number in it.  An empty table gives no pieces.  Other columns of ``docs``
    are left aside.
    """
    checkpoint_root(docs.sparkSession)
    pieces = pieces_of(docs, ranks_file, capacity).checkpoint()
    groups = pieces.where(F.col("start") == 0).count() // group_documents + 1
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], ignore_index=True)  # the same result on every run
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)[[*rows.columns[:5], "sequence_id", "offset"]]

    return pieces.groupBy(group).applyInPandas(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1,024 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``, by default the folder
    that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
