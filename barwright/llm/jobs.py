"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import (alignment, credentials, exact_copies, fingerprints, language_model, languages, main_text, mixing,
                           near_copies, packing, toxicity)
from barwright.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The word-based tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2 and 3 in turn and 3 epochs at most."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return fingerprints.fingerprints(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_copies.label_exact_copies(read_table(spark, data_dir, "documents"))


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts and digests of the base kinds, and all spans as kind:start:end."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in credentials.BASE_RULES]

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(listed(base_spans).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, directly or through others."""
    return near_copies.label_near_copies(read_table(spark, data_dir, "documents"), words=3, percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier trained on the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return language_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_alignments(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
