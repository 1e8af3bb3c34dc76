"""Toxicity scores from a lexicon that also catches misspelled terms.

Words are matched by a Levenshtein automaton that walks a trie of the lexicon:
a branch is left as soon as no term below it can be within one edit.  A window
of words around each match tells quoted or reported terms from abuse, and a
small logistic regression turns the counts of a text into its score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.prefilter import unused_name

WORD = re.compile(r"[^\W_]+(?:[*@$][^\W_]+)*")
QUOTES = "\"'«»„“”‘’"
#: Words that report or discuss a term instead of using it.
REPORTING = {"said", "says", "called", "wrote", "quote", "quoted", "word", "term", "means", "meaning", "slur"}
WINDOW = 5
FAR = 9  # stands for any distance over one edit
TOXIC_FROM = 0.7
LEAST_TIE = 18  # log-likelihood ratio from which a term's tie to toxic texts is no chance


class LevenshteinTrie:
    """Finds the term that a word begins with, give or take one edit.

    What follows the term is free, so inflected forms match too.  An edit is an
    insertion, a deletion or a replacement of one character, or a swap of two;
    terms of fewer than ``shortest`` letters must match exactly.
    """

    def __init__(self, terms: Iterable[str], shortest: int = 5):
        self.shortest = shortest
        terms = list(terms)
        self.longest = max(map(len, terms), default=0)
        self.root: dict = {}
        self.halves: dict[tuple[int, int], tuple[set[str], set[str]]] = {}
        for term in terms:
            node = self.root
            for char in term:
                node = node.setdefault(char, {})
            node[""] = term
            exact = len(term) < shortest
            half = len(term) if exact else len(term) // 2
            heads, tails = self.halves.setdefault((half, len(term)), (set(), set()))
            heads.add(term[:half])
            if not exact:
                tails.add(term[half + 1 :])

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance (0 or 1), or None."""
        # One edit leaves what is before the middle letter or what is after it
        # as it was, the latter at most one place away.
        for (half, size), (heads, tails) in self.halves.items():
            if word[:half] in heads or tails and any(word[half + 1 + i : size + i] in tails for i in (-1, 0, 1)):
                return self._walk(word)
        return None

    def _walk(self, word: str) -> tuple[str, int] | None:
        best: tuple[str, int] | None = None
        word = word[: self.longest + 1]
        # A state: trie node, its depth and last letter, and the edit distances
        # between the path so far (and the path before) and each beginning of
        # the word.  Beginnings two letters longer or shorter are too far.
        states: list[tuple] = [(self.root, 0, "", [0, 1, *[FAR] * len(word)][: len(word) + 1], None)]
        while states:
            node, depth, last, row, before = states.pop()
            if "" in node:
                near, size = min(row), len(node[""])
                if near <= (size >= self.shortest) and (not best or (near, -size) < (best[1], -len(best[0]))):
                    best = (node[""], near)
            for char, child in node.items():
                if not char:
                    continue
                new = [1 if depth == 0 else FAR, *[FAR] * len(word)]
                for i in range(max(1, depth), min(len(word), depth + 2) + 1):
                    cost = min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (char != word[i - 1]))
                    if before and i > 1 and char == word[i - 2] and last == word[i - 1]:
                        cost = min(cost, before[i - 2] + 1)
                    new[i] = cost
                if min(new) <= 1:
                    states.append((child, depth + 1, char, new, row))
        return best


@dataclass
class ToxicityModel:
    """A lexicon with the evidence of each term, spelled right and misspelled,
    and the weights of what is summed up over a text."""

    evidence: dict[str, tuple[float, float]]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __post_init__(self):
        self.trie = LevenshteinTrie(self.evidence)
        self.seen: dict[str, tuple[str, int] | None] = {}

    def match(self, word: str) -> tuple[str, int] | None:
        if word not in self.seen:
            if len(self.seen) > 500_000:
                self.seen.clear()
            self.seen[word] = self.trie.find(word)
        return self.seen[word]

    def sums(self, text: str | None) -> list[float]:
        """1, the evidence of abusive uses, that of quoted or reported ones,
        and the logarithm of the number of words."""
        text = (text or "").lower()
        found = WORD.findall(text)
        hits = {word: self.evidence[hit[0]][hit[1]] for word in set(found) if (hit := self.match(word))}
        abusive = quoted = 0.0
        if any(hits.values()):
            words = list(WORD.finditer(text))
            for i, word in enumerate(words):
                if value := hits.get(word[0]):
                    near = words[max(0, i - WINDOW) : i + WINDOW + 1]
                    before, after = text[near[0].start() : word.start()], text[word.end() : near[-1].end() + 1]
                    if is_quoted(before, after) or any(x[0] in REPORTING for x in near):
                        quoted += value
                    else:
                        abusive += value
        return [1.0, min(abusive, 30.0), min(quoted, 30.0), math.log1p(len(found))]

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        summed = np.array([self.sums(text) for text in texts], dtype=float).reshape(-1, 4)
        return 1 / (1 + np.exp(-summed @ self.weights))

    @classmethod
    def fit(cls, texts: Sequence[str], toxic: Sequence[int], least_texts: int = 3) -> ToxicityModel:
        """Learn the lexicon, then the weights.

        A term is a word or the first four to eight letters of words that at
        least ``least_texts`` toxic texts hold, with a tie to them far from
        chance.  No share of the toxic texts is asked for, as the terms of a
        rare language have a small one.  Near copies of a text vote once.
        """
        voters = {(_content_key(text), label): WORD.findall(text.lower()) for text, label in zip(texts, toxic, strict=True)}
        held = {0: Counter(), 1: Counter()}
        for (_, label), words in voters.items():
            held[label].update({word[:n] for word in set(words) for n in range(4, min(8, len(word)) + 1)})
        n = {label: sum(y == label for _, y in voters) for label in (0, 1)}
        ties = {
            stem: tie
            for stem, bad in held[1].items()
            if bad >= least_texts and bad * n[0] >= 4 * held[0][stem] * n[1]
            if (tie := _tie(bad, held[0][stem], n[1], n[0])) >= LEAST_TIE
        }
        terms: list[str] = []
        for stem in sorted(ties, key=lambda stem: (-ties[stem], -len(stem), stem)):
            if not any(stem.startswith(term) or term.startswith(stem) for term in terms):
                terms.append(stem)
        model = cls(dict.fromkeys(terms, (0.0, 0.0)))
        uses = {label: Counter() for label in (0, 1)}
        for (_, label), words in voters.items():
            uses[label].update(hit for word in set(words) if (hit := model.match(word)))
        total = {label: sum(len(set(words)) for (_, y), words in voters.items() if y == label) + 1 for label in (0, 1)}

        def evidence(use: tuple[str, int]) -> float:
            """How much likelier a toxic text is to hold such a word (logarithm)."""
            rates = [(uses[label][use] + 0.5) / total[label] for label in (0, 1)]
            return max(0.0, math.log(rates[1] / rates[0]))

        for term in terms:
            right = evidence((term, 0))
            unseen = not uses[0][term, 1] and not uses[1][term, 1]
            model.evidence[term] = (right, right if unseen else min(right, evidence((term, 1))))
        summed = np.array([model.sums(text) for text in texts], dtype=float).reshape(-1, 4)
        model.weights = _logistic(summed, np.array(toxic, dtype=float))
        return model


def is_quoted(before: str, after: str) -> bool:
    """Whether a quotation opens in ``before`` and closes in ``after``."""
    opens = max((before.rfind(q) for q in QUOTES), default=-1)
    closes = min((at for q in QUOTES if (at := after.find(q)) >= 0), default=-1)
    # An apostrophe within a word isn't a quotation mark.
    free = opens >= 0 and (opens == 0 or not before[opens - 1].isalnum())
    return free and closes >= 0 and not after[closes + 1 : closes + 2].isalnum()


def _content_key(text: str) -> int:
    """Equal for most near copies: the least checksum of five words in a row."""
    words = text.encode("utf-8", "replace").split()
    return min((zlib.crc32(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))), default=0)


def _tie(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Log-likelihood ratio of a word's share in toxic and in other texts."""
    share = (bad + good) / max(1, all_bad + all_good)
    return 2 * sum(k * math.log(k / (n * share)) for k, n in ((bad, all_bad), (good, all_good)) if k)


def _logistic(rows: np.ndarray, wanted: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, rows.T @ (chance - wanted) + ridge * weights)
    return weights


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 2000, most_chars: int = 1 << 16) -> ToxicityModel:
    """Fit a model on at most ``most_rows`` toxic and as many other documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).
    Longer texts than ``most_chars`` are not learned from.  Without labels the
    lexicon is empty and every score is 0.5.
    """
    usable = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    some = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for y in (0, 1)]
    # At most 2 * most_rows ids are broadcast.
    chosen = docs.select("doc_id", "text").where(F.length("text") <= most_chars).join(F.broadcast(some[0].union(some[1])), "doc_id")
    rows = sorted(chosen.collect(), key=lambda r: (r["doc_id"], r["text"]))
    return ToxicityModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """Add the double ``name``: the score of ``text``, null counting as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype=float)

    # Marked nondeterministic so that a filter on the result doesn't run it twice.
    return docs.withColumn(name, score.asNondeterministic()("text"))


def _held_out(name: str = "doc_id"):
    return F.crc32(F.col(name).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every text of ``documents``.

    A third of the documents is held out by a checksum of doc_id; the model
    learns from ``labels`` of the others.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(docs, labels.where(~_held_out()))
    return with_toxicity(docs, model, "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents; the model learns from all of ``labels``.

    All columns are kept as they are.
    """
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    name = unused_name(docs, "toxicity")
    return with_toxicity(docs, model, name).where(F.col(name) < TOXIC_FROM).select(*docs.columns)
