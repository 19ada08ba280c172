"""Small made-up documents with the odd rows that real corpora hold: nulls, empties, copies, very long texts."""

from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    # Names that the operators also use for their own columns.
    T.StructField("size", T.StringType()), T.StructField("entry", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("fingerprint", T.StringType()), T.StructField("key", T.StringType()),
])


def documents(spark, rows):
    """Documents from (doc_id, text, source) with extra columns of clashing names."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x") for r in rows], DOCS)


LONG = " ".join(f"word{i % 977}, number {i}." for i in range(9000))
ODD = [
    (1, "The same text\nhere.", "b"), (2, "The same  text here.", "a"), (3, "Thesametexthere.", None), (4, None, "b"), (5, "", "b"),
    (6, " \n\t ", "a"), (7, LONG, "b"), (8, LONG + " end", "c"), (9, "Ünïcödé 漢字   don't 42x7!? ...", "a"), (10, "a", "c"), (10, "a", "c"),
]
