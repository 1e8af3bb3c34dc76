"""Removing lines that follow a template found in many documents.

Lines are parsed as log messages are, by a tree of fixed depth: words with a
digit become a placeholder, and a line's leaf is given by its number of words
and its first four.  Lines made mostly of such words, as the rows of a table,
keep them and match only equal lines.  Within a leaf, lines that agree in most
places share a template whose other places are left open.  Passages of one or
more lines whose templates recur across documents are boilerplate, of which only
the first is kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.prefilter import possibly_in, unused_name, value_map
from pricetrail.settings import checkpoint_root

OPEN = "<*>"
WORD_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"
ODD_SPACES = ("  ", "\t", "\r", "\f", "\v")  # what a line can hold of white space besides single spaces
DEPTH = 4  # leading words that choose the leaf
ALIKE = 0.7  # share of a template's fixed places in which a line must agree
LEAST_REPEATED_WORDS = 100  # words of a passage times the documents that hold it
LEAST_WORDS = 10  # shorter passages are ordinary text, such as the keywords of source code
ROWS_AT_ONCE = 2000
PARTS = 16  # a leaf's lines are merged in so many parts first, then together


class Templates:
    """The templates of one leaf; all have the same number of words."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {OPEN: 0}
        self.names = [OPEN]
        self.rows = np.zeros((0, 0), dtype=np.int32)
        self.size = 0
        self.listed: defaultdict[tuple[int, int], set[int]] = defaultdict(set)  # templates by a place and its word

    def add(self, line: str) -> int:
        """The number of the template that ``line`` joins or starts."""
        found = line.split(" ")
        for word in found:
            if word not in self.words:
                self.words[word] = len(self.names)
                self.names.append(word)
        numbers = [self.words[word] for word in found]
        row = np.array(numbers, dtype=np.int32)
        near = sorted(set().union(*[self.listed[place] for place in enumerate(numbers) if place in self.listed]))
        if near:
            rows = self.rows[near]
            same = ((rows == row) & (rows != 0)).sum(axis=1)
            fits = np.where(same >= _least_same((rows != 0).sum(axis=1), len(row)), same, -1)
            best = int(fits.argmax())
            if fits[best] >= 0:
                differs = (rows[best] != row) & (rows[best] != 0)
                if differs.any():
                    self.rows[near[best]][differs] = 0
                    self._list(near[best])
                return near[best]
        if self.size == len(self.rows):
            grown = np.zeros((max(4, 2 * self.size), len(row)), dtype=np.int32)
            if self.size:
                grown[: self.size] = self.rows
            self.rows = grown
        self.rows[self.size] = row
        self.size += 1
        self._list(self.size - 1)
        return self.size - 1

    def _list(self, number: int) -> None:
        """List a template under so many of its fixed places that every line
        that fits it has the word of one of them, rare words first."""
        row = self.rows[number]
        fixed = np.flatnonzero(row)[::-1]
        places = list(zip(fixed.tolist(), row[fixed].tolist(), strict=True))
        places.sort(key=lambda place: len(self.listed[place]) if place in self.listed else 0)
        for place in places[: max(0, len(places) - int(_least_same(len(places), len(row))) + 1)]:
            self.listed[place].add(number)

    def text(self, number: int) -> str:
        return " ".join([self.names[i] for i in self.rows[number]])


def _least_same(fixed: np.ndarray | int, n_words: int) -> np.ndarray:
    """In how many places a line must agree with a template of ``fixed`` places.

    At least half of all places stay fixed, or a template would fit any line.
    """
    return np.maximum(np.ceil(ALIKE * np.asarray(fixed)), n_words / 2)


def _is_filled(line: Column) -> Column:
    return F.octet_length(F.ltrim(line, F.lit(" \t\r\f\v"))) > 0


def _merged(lines: DataFrame, groups: list[str]) -> DataFrame:
    """leaf, key and template of ``lines`` (leaf, part, key, line), merging lines
    that are equal in ``groups``.

    A partition's lines come sorted, so one group's templates are held at a time.
    """

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, str]]:
        every = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(every, key=lambda row: tuple(getattr(row, name) for name in groups)):
            templates = Templates()
            numbers = [(row.leaf, row.key, templates.add(row.line)) for row in group]
            texts = [templates.text(i) for i in range(templates.size)]
            yield from ((leaf, key, texts[number]) for leaf, key, number in numbers)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(placed(batches), ROWS_AT_ONCE):
            yield pd.DataFrame(some, columns=["leaf", "key", "template"])

    sorted_lines = lines.select("leaf", "part", "key", "line").repartition(*groups).sortWithinPartitions(*groups, "line")
    return sorted_lines.mapInPandas(rows, "leaf long, key long, template string").checkpoint()


def _passages(lines: DataFrame, least_repeated_words: int) -> DataFrame:
    """Passages of neighbouring ``lines`` (doc_id, line_no, n_words,
    template_key): doc_id, first and last line number, words and a key that
    equal sequences of templates share.

    Listed are those that reach half of ``least_repeated_words`` at most with
    their last line, or with their first.  Each line of a longer passage lies
    in such a part of it that has half of these words, enough for two documents.
    """
    reach = least_repeated_words // 2 + 1  # lines after its first that a passage can have

    def parts(rows: pd.DataFrame, starts: int) -> Iterator[pd.DataFrame]:
        doc, line_no, words, keys = (rows[name].to_numpy() for name in ("doc_id", "line_no", "n_words", "template_key"))
        keys = keys.view(np.uint64)
        first = last = np.arange(starts)
        total, passage = words[first], keys[first]
        while len(first):
            columns = [doc[first], line_no[first], line_no[last], total, passage.view(np.int64)]
            yield pd.DataFrame(dict(zip(["doc_id", "first", "last", "n_words", "passage"], columns, strict=True)))
            on = last + 1 < len(rows)
            first, last, total, passage = first[on], last[on] + 1, total[on], passage[on]
            longer = total + words[last]
            on = (doc[last] == doc[first]) & (line_no[last] == line_no[last - 1] + 1)
            on &= (2 * total < least_repeated_words) | (2 * (longer - words[first]) < least_repeated_words)
            first, last, total = first[on], last[on], longer[on]
            passage = (passage[on] ^ (passage[on] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + keys[last]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = max(0, len(rows) - reach)
            yield from parts(rows, starts)
            rest = rows[starts:]
        if rest is not None:
            yield from parts(rest, len(rest))

    id_type = lines.schema["doc_id"].dataType.simpleString()
    in_order = lines.select("doc_id", "line_no", "n_words", "template_key").repartition("doc_id").sortWithinPartitions("doc_id", "line_no")
    return in_order.mapInPandas(listed, f"doc_id {id_type}, first int, last int, n_words long, passage long")


def recurring_lines(
    docs: DataFrame, least_repeated_words: int = LEAST_REPEATED_WORDS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """doc_id and line_no of every line to drop from ``docs`` (doc_id, text).

    Blank lines are neither dropped nor counted by ``line_no``.  A passage is
    one line or several neighbouring ones.  It recurs when it has ``least_words``
    at least, two documents or more hold its templates in this order and its words
    times those documents reach ``least_repeated_words``: 50 words in two
    documents, however they are broken into lines, or a short notice in many.  All
    its lines are listed but for the place with the least doc_id and line number.
    Rows with one doc_id count as one document, whose equal lines are listed alike.
    """
    checkpoint_root(docs.sparkSession)
    # The costly patterns run only on lines that need them.
    odd = reduce(Column.__or__, [F.col("line").contains(space) for space in ODD_SPACES])
    spaced = F.trim(F.when(odd, F.regexp_replace("line", r"\s+", " ")).otherwise(F.col("line")))
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", WORD_WITH_DIGIT, OPEN)).otherwise(F.col("line"))
    n_words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    n_open = (F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(OPEN), F.lit("")))) / len(OPEN)
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.filter(F.split("text", "\n"), _is_filled)).alias("line_no", "line"))
        .select("doc_id", "line_no", spaced.alias("line"))
        .select("*", masked.alias("masked"), n_words.alias("n_words"))
        .withColumn("exact", 2 * n_open > F.col("n_words"))
        .select("doc_id", "line_no", "n_words", "exact", F.when(F.col("exact"), F.col("line")).otherwise(F.col("masked")).alias("line"))
        .withColumn("key", F.xxhash64("line"))
        .withColumn("leaf", F.xxhash64("n_words", F.when(F.col("exact"), F.col("line")).otherwise(F.substring_index("line", " ", DEPTH))))
        .drop("exact")
    )
    places = lines.drop("line").checkpoint()
    # Leaves of a single document hold no recurring template.
    leaves = (
        places.groupBy("leaf")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where(F.col("low") < F.col("high"))
        .select("leaf")
        .checkpoint()
    )
    # Most lines are sorted out before anything is shuffled.
    shared_leaves = value_map(leaves, "leaf").checkpoint()
    likely = possibly_in(lines.select("leaf", "key", "line"), shared_leaves, "leaf")
    distinct = likely.join(leaves, "leaf", "left_semi").groupBy("leaf", "key").agg(F.any_value("line").alias("line"))
    parts = _merged(distinct.withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")), ["leaf", "part"])
    part_templates = parts.select("leaf", F.lit(0).alias("part"), F.xxhash64("template").alias("key"), F.col("template").alias("line"))
    whole = _merged(part_templates.distinct(), ["leaf"])
    named = (
        parts.select("leaf", F.col("key").alias("line_key"), F.xxhash64("template").alias("key"))
        .join(whole, ["leaf", "key"])
        .select("leaf", F.col("line_key").alias("key"), F.xxhash64("leaf", "template").alias("template_key"))
        .checkpoint()
    )
    found = possibly_in(places, shared_leaves, "leaf").join(named, ["leaf", "key"]).select("doc_id", "line_no", "n_words", "template_key")
    shared = (
        found.groupBy("template_key")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where(F.col("low") < F.col("high"))
        .select("template_key")
    )
    passages = _passages(found.join(shared, "template_key", "left_semi"), least_repeated_words).checkpoint()
    recurring = (
        passages.groupBy("passage", "n_words", "doc_id")
        .agg(F.min("first").alias("first"))
        .groupBy("passage", "n_words")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "first")).alias("kept"))
        .where((F.col("documents") >= 2) & (F.col("n_words") >= least_words))
        .where(F.col("n_words") * F.col("documents") >= least_repeated_words)
        .select("passage", "kept")
        .checkpoint()
    )
    return (
        passages.join(recurring, "passage")
        .where(F.struct("doc_id", "first") != F.col("kept"))
        .groupBy("doc_id", "first")
        .agg(F.max("last").alias("last"))
        .select("doc_id", F.explode(F.sequence("first", "last")).alias("line_no"))
        .distinct()
    )


def without_recurring_lines(docs: DataFrame, dropped_lines: str | None = None) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``.

    All rows and columns stay; a text whose every line recurs becomes empty, a
    null text stays null.  ``dropped_lines`` names a column to add with the
    number of lines taken out.
    """
    gone, split = unused_name(docs, "gone"), unused_name(docs, "split_lines")
    dropped = recurring_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone)).checkpoint()
    losing = value_map(dropped, "doc_id").checkpoint()
    # Documents that lose nothing stay where they are.
    others = possibly_in(docs, losing, "doc_id", inside=False)
    lines = possibly_in(docs, losing, "doc_id").join(dropped, "doc_id", "left").withColumn(split, F.split("text", "\n"))
    every = F.sequence(F.lit(0), F.size(split) - 1)
    filled = F.filter(every, lambda i: _is_filled(F.get(split, i)))
    left = F.array_except(every, F.transform(gone, lambda i: F.get(filled, i)))
    text = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    columns = [F.when(F.col(gone).isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    count = [F.greatest(F.size(gone), F.lit(0)).alias(dropped_lines)] if dropped_lines else []
    none = [F.lit(0).alias(dropped_lines)] if dropped_lines else []
    return lines.select(*columns, *count).union(others.select(*docs.columns, *none))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` (doc_id, text) without recurring lines, and how many
    lines each has lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_recurring_lines(docs, "dropped_lines")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take recurring lines out of ``docs``, keeping its rows and columns."""
    return without_recurring_lines(docs)
