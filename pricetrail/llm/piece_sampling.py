"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

A word's pieces form a lattice.  Forward filtering sums the weights of all ways
to reach each position; backward sampling then draws one way through, piece by
piece from the end, with exactly its share of the total weight.  Draws depend
on the row's key and the place in the text alone, so a row is always segmented
alike, wherever it runs.  Any text decodes to itself: characters without a piece
are written as bytes.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

LONGEST_PIECE = 16
WORDS_AT_ONCE = 200_000
CELLS_AT_ONCE = 1 << 22  # letters of all lattices that are held at once
TINY = 1e-150  # weights below it are raised again; only their shares matter
WORD = re.compile(" *[^ ]+| +")  # a piece holds spaces only at its beginning
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, one for each of ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PieceLattice:
    """Encodes and decodes with the pieces of a SentencePiece model file.

    A piece's weight falls with its rank in the vocabulary as word frequencies
    do; ``sharpness`` is the exponent, and the higher it is, the more often the
    likeliest segmentation is drawn.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes_of = [b""] * model.vocab_size()
        self.first_byte = model.piece_to_id("<0x00>")
        pieces: list[tuple[str, int, float]] = []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.bytes_of[i] = bytes([i - self.first_byte])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes_of[i] = piece.encode()
                if len(piece) <= LONGEST_PIECE:
                    pieces.append((piece, i, (10.0 - model.get_score(i)) ** -sharpness))
        codes = self._codes([p for p, _, _ in pieces], LONGEST_PIECE)
        keys = np.zeros(len(pieces), dtype=np.uint64)
        for i in range(LONGEST_PIECE):
            keys = np.where(codes[:, i] > 0, keys * BASE + codes[:, i], keys)
        keys *= GOLDEN  # spreads short pieces over all leading bits
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for _, i, _ in pieces], dtype=np.int32)[order]
        self.weights = np.array([w for _, _, w in pieces])[order]
        # Where keys with the same leading 20 bits begin.
        self.begins = np.searchsorted(self.keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.diff(self.begins).max())

    @staticmethod
    def _codes(words: Sequence[str], longest: int) -> np.ndarray:
        """Character codes, a row per word, with 0 for what is left.  NUL, which
        has no piece, is looked up as another character without one."""
        safe = [w.replace("\0", "\U0010ffff") if "\0" in w else w for w in words]
        return np.array(safe, dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest).astype(np.uint64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the pieces, -1 if it is none."""
        lead = (keys >> np.uint64(44)).astype(np.int64)
        at, found = self.begins[lead], np.full(keys.shape, -1, dtype=np.int32)
        for i in range(self.most):
            place = np.minimum(at + i, len(self.keys) - 1)
            hit = self.keys[place] == keys
            found[hit] = place[hit]
        return found

    def lattices(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """For every word, end and length (less one) the piece there, and the
        share of the ways to this end whose last piece is at most that long.

        A character without a piece is an edge -2 of little weight.
        """
        longest = max(map(len, words))
        most = min(longest, LONGEST_PIECE)
        codes = self._codes(words, longest)
        edges = np.full((len(words), longest + 1, most), -1, dtype=np.int32)
        keys = np.zeros((len(words), longest), dtype=np.uint64)
        for size in range(1, most + 1):
            keys = keys[:, : longest - size + 1] * BASE + codes[:, size - 1 : longest]
            inside = codes[:, size - 1 : longest] > 0
            edges[:, size:, size - 1] = np.where(inside, self._find(keys * GOLDEN), -1)
        single = edges[:, 1:, 0]
        single[(single < 0) & (codes > 0)] = -2
        reach = np.zeros((len(words), longest + 1))
        reach[:, 0] = 1  # forward: the total weight of all ways to each position
        shares = np.ones(edges.shape, dtype=np.float32)
        for end in range(1, longest + 1):
            begin = max(0, end - most)
            ways = (self._weights(edges[:, end, : end - begin]) * reach[:, begin:end][:, ::-1]).cumsum(axis=1)
            reach[:, end] = ways[:, -1]
            shares[:, end, : end - begin] = ways / np.maximum(ways[:, -1:], 1e-300)
            if end > LONGEST_PIECE:
                low = (reach[:, end] < TINY) & (reach[:, end] > 0)
                if low.any():
                    reach[low, begin : end + 1] /= reach[low, end][:, None]
        return edges, shares

    def _weights(self, edges: np.ndarray) -> np.ndarray:
        return np.where(edges >= 0, self.weights[edges], np.where(edges == -2, 1e-6, 0.0))

    def encode(self, texts: Sequence[str], keys: Sequence[int], seed: int = 0) -> list[np.ndarray]:
        """The piece ids of every text, drawn by its key."""
        result: list[list[np.ndarray]] = [[] for _ in texts]
        words: list[str] = []
        owners: list[tuple[int, int, int]] = []  # text, its first word here, that word's number in it
        for i, text in enumerate(texts):
            parts = _words(text)
            for begin in range(0, len(parts), WORDS_AT_ONCE):
                owners.append((i, len(words), begin))
                words += parts[begin : begin + WORDS_AT_ONCE]
                if len(words) >= WORDS_AT_ONCE:
                    self._draw(words, owners, keys, seed, result)
                    words, owners = [], []
        self._draw(words, owners, keys, seed, result)
        return [np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32) for parts in result]

    def _draw(self, words: list[str], owners: list[tuple[int, int, int]], keys: Sequence[int], seed: int, result: list[list[np.ndarray]]) -> None:
        if not words:
            return
        starts = np.array([first for _, first, _ in owners] + [len(words)])
        place = np.arange(len(words)) - np.repeat(starts[:-1] - [n for _, _, n in owners], np.diff(starts))
        row = np.repeat(np.array([keys[i] for i, _, _ in owners], dtype=np.int64).view(np.uint64), np.diff(starts))
        draws = _mixed(_mixed(row + np.uint64(seed) * GOLDEN) + place.astype(np.uint64) * GOLDEN)
        known: dict[str, int] = {}
        index = np.array([known.setdefault(word, len(known)) for word in words])
        unique = np.array(list(known), dtype=object)
        lengths = np.array([len(word) for word in unique])
        counts = np.zeros(len(words), dtype=np.int64)
        drawn: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for chosen in _alike(lengths):
            edges, shares = self.lattices(unique[chosen].tolist())
            local = np.full(len(unique), -1)
            local[chosen] = np.arange(len(chosen))
            active = np.flatnonzero(local[index] >= 0)
            word, end = local[index[active]], lengths[index[active]]
            turn = 0
            while len(active):
                chance = (_mixed(draws[active] + np.uint64(turn)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
                pick = (shares[word, end] <= chance[:, None]).sum(axis=1)
                edge = edges[word, end, pick]
                letter = np.array([-ord(unique[chosen[w]][e - 1]) - 1 for w, e in zip(word[edge == -2], end[edge == -2], strict=True)], dtype=np.int32)
                ids = self.ids[edge]
                ids[edge == -2] = letter
                drawn.append((active, np.full(len(active), turn), ids))
                counts[active] += 1
                end = end - pick - 1
                on = end > 0
                active, word, end = active[on], word[on], end[on]
                turn += 1
        ends = counts.cumsum()
        ids = np.zeros(int(ends[-1]), dtype=np.int32)
        for which, turn, values in drawn:  # the first draw of a word is its last piece
            ids[ends[which] - 1 - turn] = values
        bounds = np.concatenate([[0], ends])[starts]
        for (i, _, _), begin, end in zip(owners, bounds[:-1], bounds[1:], strict=True):
            result[i].append(self._spelled(ids[begin:end]))

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece (negative codes) by their bytes."""
        missing = ids < 0
        if not missing.any():
            return ids
        spelled = [chr(-code - 1).encode() for code in ids[missing].tolist()]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[missing] = [len(x) for x in spelled]
        result = np.repeat(ids, sizes)
        result[np.repeat(missing, sizes)] = np.frombuffer(b"".join(spelled), dtype=np.uint8).astype(np.int32) + self.first_byte
        return result

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` were drawn from."""
        return b"".join([self.bytes_of[i] for i in ids]).decode()


def _alike(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Places of words of like length, which share a matrix of bounded size."""
    low = 0
    for high in itertools.chain((4, 6, 8, 11, LONGEST_PIECE), (LONGEST_PIECE << i for i in itertools.count(1))):
        if low >= lengths.max():
            return
        chosen = np.flatnonzero((lengths > low) & (lengths <= high))
        at_once = max(1, CELLS_AT_ONCE // high)
        yield from (chosen[i : i + at_once] for i in range(0, len(chosen), at_once))
        low = high


def _words(text: str) -> list[str]:
    """The text cut where a space follows another character; no piece lies
    across such a place."""
    if "  " in text or text.endswith(" "):
        return WORD.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


_lattices: dict[tuple[str, float], PieceLattice] = {}


def piece_lattice(model_file: str, sharpness: float) -> PieceLattice:
    """The lattice of a model file, loaded once per Python worker."""
    if (model_file, sharpness) not in _lattices:
        _lattices[model_file, sharpness] = PieceLattice(model_file, sharpness)
    return _lattices[model_file, sharpness]


def sampled_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, rows_at_once: int = 500) -> DataFrame:
    """doc_id, the piece ids drawn for ``text``, and whether they decode to it.

    A null text counts as empty and has no pieces.  Another ``seed`` draws
    other segmentations, as for another epoch.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file, sharpness)
        for batch in batches:
            for begin in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(begin, rows_at_once)
                texts = [text or "" for text in part["text"].to_pylist()]
                drawn = lattice.encode(texts, [key or 0 for key in part["doc_id"].to_pylist()], seed)
                same = [lattice.decode(ids.tolist()) == text for ids, text in zip(drawn, texts, strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in drawn])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(drawn))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(same)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece_ids array<int>, lossless boolean")


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled pieces of every text of ``documents``.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``, by default the folder that
    TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sampled_pieces(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
