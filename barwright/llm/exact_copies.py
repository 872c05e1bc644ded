"""Exact copies of documents, found without gathering a group of copies in one task.

Copies are combined three times, always by the full text and not only by its
digest: within each task, among the tasks that share a salt, and over all
salts.  However often a text occurs, every task passes on one row for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.storage import stored

SALTS = 32


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text's UTF-8 bytes in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def distinct_texts(docs: DataFrame, winner: Column, digest: Callable[[Column], Column] = sha256,
                   salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, text, the largest ``winner`` and the number of copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # The salt is fixed within a task, so the task's own copies meet before they are sent on.
    rows = docs.select((F.spark_partition_id() % salts).alias("salt"), digest(text).alias("digest"),
                       text.alias("text"), winner.alias("winner"), F.lit(1).alias("copies"))
    merged = [F.max("winner").alias("winner"), F.sum("copies").alias("copies")]
    return rows.groupBy("salt", "digest", "text").agg(*merged).groupBy("digest", "text").agg(*merged)


def label_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns doc_id, keep_id (the largest doc_id with the same text), group_size,
    kept and text_sha256, one row per row of ``docs``.  A missing text counts as
    empty.  Rows that repeat a doc_id count each and share their flag; in a
    group without any doc_id, keep_id is null and all rows are kept.  An empty
    table gives an empty result; further columns are ignored.

    ``digest`` only speeds up the search: different texts stay apart even where
    their digests agree.
    """
    texts = distinct_texts(docs, F.col("doc_id"), digest, salts)
    digests = stored(
        texts.groupBy("digest").agg(F.count("*").alias("texts"), F.max("winner").alias("keep_id"),
                                    F.sum("copies").alias("group_size")),
        "exact-copies")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"), sha256(text).alias("text_sha256"))
    labelled = rows.drop("text").join(digests.where("texts = 1").drop("texts"), "digest")
    ambiguous = digests.where("texts > 1").select("digest")
    if not ambiguous.isEmpty():
        apart = texts.join(ambiguous, "digest", "left_semi").withColumnsRenamed({"winner": "keep_id", "copies": "group_size"})
        labelled = labelled.unionByName(rows.join(apart, ["digest", "text"]).drop("text"))
    return labelled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                           "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one whole row of each distinct text: the one with the largest doc_id.

    Among rows that also share the doc_id, the largest in its other columns
    stays (their types must have an order).  Missing and empty texts are one group.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    winner = F.struct("doc_id", F.col("text").isNotNull().alias("has_text"), *[docs[c].alias(f"other{i}") for i, c in enumerate(rest)])
    kept = distinct_texts(docs, winner)
    columns = {"doc_id": F.col("winner.doc_id"), "text": F.when(F.col("winner.has_text"), F.col("text")),
               **{c: F.col(f"winner.other{i}") for i, c in enumerate(rest)}}
    return kept.select(*[columns[c].alias(c) for c in docs.columns])
