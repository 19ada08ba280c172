"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes it as Parquet and reads
it again as the next stage's ``docs``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.exact_dedup import without_copies
from demandcast.llm.mixing import mix_sources
from demandcast.llm.packing import pack_documents
from demandcast.llm.queries import TOXIC_FROM, tokenizer_file
from demandcast.llm.simhash import near_duplicates
from demandcast.llm.toxicity import fit_toxicity
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise, read_table


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _same_columns(model.score(docs, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return _same_columns(without_copies(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; documents without an id stay."""
    found = near_duplicates(docs, shingle_words=3, max_bits=3)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    return _same_columns(docs.join(dropped, "doc_id", "left_anti"), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; those without words are never taken."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    taken = taken.withColumnRenamed("doc_id", "_taken_id")
    repeated = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).withColumn("_time", F.explode(F.sequence(F.lit(1), "_times")))
    return _same_columns(repeated, docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; every stage's result is kept in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), fresh_folder(spark, name.replace(" ", "-")))
    return docs
