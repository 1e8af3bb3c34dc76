"""Expressions over item names: report file names and spelling keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters kept in a report file name besides letters and digits of any
# script: underscore, dot and hyphen.
_NOT_FILE_SAFE = r"[^\p{L}\p{N}_.\-]"


def safe_file_name(item: str | Column = "item") -> Column:
    """Report file name: spaces become ``_``, then everything but Unicode
    letters and digits, ``_``, ``.`` and ``-`` is removed, then ``.csv``."""
    c = F.col(item) if isinstance(item, str) else item
    return F.concat(F.regexp_replace(F.translate(c, " ", "_"), _NOT_FILE_SAFE, ""), F.lit(".csv"))


def simple_file_name(item: str | Column = "item") -> Column:
    """Change-log file name: spaces become ``_`` and ``.csv`` is appended;
    every other character, ``/`` included, stays."""
    c = F.col(item) if isinstance(item, str) else item
    return F.concat(F.translate(c, " ", "_"), F.lit(".csv"))


def _build_spelling_key():
    # Built in a closure so the function ships to Python workers by value and
    # executors need not have this package installed.
    import unicodedata

    def spelling_key_of(name: str | None) -> str | None:
        """NFKC-normalised, fully case-folded name with only letters and digits."""
        if name is None:
            return None
        folded = unicodedata.normalize("NFKC", name).casefold()
        return "".join(ch for ch in folded if unicodedata.category(ch)[0] in "LN")

    def keys(names: pd.Series) -> pd.Series:
        return names.map(spelling_key_of)

    return spelling_key_of, pandas_udf(keys, StringType())


spelling_key_of, _spelling_key = _build_spelling_key()


def spelling_key(item: str | Column = "item") -> Column:
    """Spelling key of a name (Arrow-batched; apply it to distinct names)."""
    c = F.col(item) if isinstance(item, str) else item
    return _spelling_key(c)


# File systems refuse names over 255 bytes.  A piece of 60 characters fits even
# if each of them takes four bytes or is escaped.
PIECE_CHARS = 60


def name_pieces(name: str | Column, count: int) -> list[Column]:
    """``name`` cut into ``count`` pieces that fit nested folders."""
    c = F.col(name) if isinstance(name, str) else name
    return [F.substring(c, i * PIECE_CHARS + 1, PIECE_CHARS) for i in range(count)]


def name_rest(name: str | Column) -> Column:
    """What follows the first piece of ``name``: ``_`` if nothing does, and a
    checksum if it does not fit a folder name itself."""
    c = F.col(name) if isinstance(name, str) else name
    rest = F.substring(c, PIECE_CHARS + 1, 1 << 30)
    return F.when(rest == "", "_").when(F.length(rest) <= PIECE_CHARS, rest).otherwise(F.md5(rest))
