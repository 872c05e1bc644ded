"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame; all but the
last return the columns of the documents table.  ``run`` writes every stage's
result as Parquet to the shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.llm import exact_copies, language_model, mixing, near_copies, packing
from barwright.llm.jobs import tokenizer_file
from barwright.llm.storage import stored
from barwright.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text of their language."""
    return language_model.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences of at most 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
