"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  A
stage's result is written as Parquet and read again by the next one, so a run
that loses executors repeats one stage at most.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import line_templates, near_dedup, packing, string_kernel, toxicity
from pricetrail.settings import scratch_path


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", string_kernel.keep_identified),
    ("toxicity", toxicity.keep_civil),
    ("line_dedup", line_templates.drop_recurring_lines),
    ("near_dedup", near_dedup.keep_one_of_each),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    The stages' results stay in a fresh folder under ``spark.checkpoint.dir``.
    """
    out = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
