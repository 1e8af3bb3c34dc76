"""Language identification with string kernels.

Two texts are alike by the character n-grams (two to four bytes) that both
hold, whatever their counts: a blended-spectrum presence kernel.  The kernel to
a few landmark texts (Nyström's approximation) turns kernel ridge regression,
one language against the rest, into products of small matrices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.prefilter import unused_name

LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
SIZES = (2, 3, 4)
FEATURES = 1 << 13
BATCH_CHARS = 1 << 20
UNDETERMINED = "und"
LEAST_SCORE = 0.1  # texts below it fit no learned language


def presence(texts: Sequence[str]) -> np.ndarray:
    """A row per text that marks its hashed n-grams, scaled to length 1."""
    marks = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(marks, texts, strict=True):
        codes = np.frombuffer(b" %b " % text.lower().encode("utf-8", "replace").translate(NOT_LETTERS), dtype=np.uint8)
        for begin in range(0, len(codes), BATCH_CHARS):
            part = codes[begin : begin + BATCH_CHARS + SIZES[-1] - 1].astype(np.uint32)
            gram = part
            for size in range(2, min(SIZES[-1], len(part)) + 1):
                gram = gram[:-1] * np.uint32(0x01000193) ^ part[size - 1 :]
                if size in SIZES:
                    row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)] = 1
    lengths = np.sqrt(marks.sum(axis=1, keepdims=True))
    return marks / np.maximum(lengths, 1)


@dataclass
class StringKernelModel:
    """Landmark rows and, per language, a weight for each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str], langs: Sequence[str], landmarks: int = 192, ridge: float = 0.1) -> StringKernelModel:
        """Fit on labelled texts; the first ``landmarks`` of them are those."""
        languages = sorted(set(langs))
        if not languages:
            return cls([], np.zeros((0, FEATURES), dtype=np.float32), np.zeros((0, 0), dtype=np.float32))
        rows = presence(texts)
        marks = rows[:landmarks]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        use = values > 1e-6 * values.max(initial=1e-6)
        root = vectors[:, use] / np.sqrt(values[use])  # kernel to landmarks -> features
        features = (rows @ marks.T) @ root
        wanted = np.array([[lang == one for one in languages] for lang in langs], dtype=np.float64).reshape(-1, len(languages))
        solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
        return cls(languages, marks, (root @ solved).astype(np.float32))

    def predict(self, texts: Sequence[str | None], batch: int = 128) -> tuple[list[str], list[float]]:
        """The best language of each text and its score from 0 to 1.

        Texts that are null or have no letters are undetermined, with score 0.
        """
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and LETTER.search(text)] if self.languages else []
        for begin in range(0, len(known), batch):
            some = known[begin : begin + batch]
            values = presence([texts[i] for i in some]) @ self.landmarks.T @ self.weights
            for i, best, value in zip(some, values.argmax(axis=1), values.max(axis=1), strict=True):
                found[i], scores[i] = self.languages[best], float(np.clip(value, 0, 1))
        return found, scores


def learn(labelled: DataFrame, most_rows: int = 2000, most_chars: int = 1 << 16) -> StringKernelModel:
    """Fit a model on about ``most_rows`` random rows of ``labelled``
    (doc_id, text, lang), none longer than ``most_chars``.

    Rows without text, letters or language teach nothing.  Without any row the
    model finds every text undetermined.
    """
    usable = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") <= most_chars) & F.col("text").rlike(r"\p{L}")
    )
    total = labelled.where(F.col("lang").isNotNull()).count()
    chance = min(1.0, most_rows / max(total, 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(chance * (1 << 20)) + 1).limit(2 * most_rows)
    rows = sorted(drawn.collect(), key=lambda r: (hash_order(r["doc_id"]), r["text"], r["lang"]))
    return StringKernelModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def hash_order(key: int) -> int:
    """A fixed random-looking order of integer keys."""
    return (key * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF


def with_language(docs: DataFrame, model: StringKernelModel, name: str) -> DataFrame:
    """Add the struct ``name`` (lang_pred, score) computed from ``text``."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    # Marked nondeterministic so that a filter on the result doesn't run it twice.
    return docs.withColumn(name, identify.asNondeterministic()("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``.

    A quarter of the documents is held out by a checksum of doc_id; the model
    learns from a sample of the others that have a ``lang``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = learn(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model, "found").select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language.

    The model learns from ``docs`` itself; all columns are kept as they are.  Where no
    row has a language to learn from, every document with a letter stays.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    name = unused_name(docs, "language")
    found = with_language(docs, model, name)
    fits = (F.col(f"{name}.lang_pred") != UNDETERMINED) & (F.col(f"{name}.score") >= LEAST_SCORE)
    return found.where(fits).select(*docs.columns)
