"""Small tables for the corpus operators, with the odd rows that raw data has."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string"


def docs_table(spark, texts, sources=None, first=0):
    """Documents numbered from ``first``; the last column clashes with a name that operators return."""
    rows = [(first + i, t, "en", sources[i] if sources else "s", len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
