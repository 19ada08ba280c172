"""Jobs over a folder of tables: each reads whole tables and returns what its operator found, ids and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.conversations import conversation_digests, repair_conversations
from demandcast.llm.exact_dedup import exact_duplicates
from demandcast.llm.lexical_search import ranked_documents
from demandcast.llm.line_dedup import LineIndex
from demandcast.llm.mixing import mix_sources
from demandcast.llm.packing import pack_documents
from demandcast.llm.personal_data import KINDS, personal_data
from demandcast.llm.simhash import near_duplicates
from demandcast.llm.token_files import read_token_files, write_token_files
from demandcast.llm.toxicity import fit_toxicity
from demandcast.llm.url_filter import Rule, judge_urls
from demandcast.llm.vector_search import nearest_vectors
from demandcast.llm.warc import read_archives, write_archives
from demandcast.session import fresh_folder
from demandcast.sources.tables import read_table

# Documents with this score or more count as toxic.
TOXIC_FROM = 0.3
URL_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from all learning, to measure accuracy."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which of them stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report every record read back from them; damage in them is an error."""
    records = read_archives(spark, write_archives(read_table(spark, tables_dir, "pages")))
    page = lambda column: F.split(column, ":")[2].try_cast("long")
    damage = F.raise_error(F.concat_ws(" ", F.lit("damaged archive"), "path", F.lit("at byte"), "offset", "problem"))
    return records.select(
        F.when(F.col("problem").isNull(), page("record_id")).otherwise(damage.cast("long")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def token_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token id files and report every document read back from them."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources the weights 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_line_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because at least five documents hold them, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, fresh_folder(spark, "lines"), min_docs=5, min_chars=40)
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find items that leaked into the corpus."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items, count=20)


def conversation_repairs(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation, the cheapest edits that repair it, and a digest of what they lead to."""
    report, repaired = repair_conversations(turns, ids)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_conv_id")
    return (
        report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
        .select(*report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind the patterns find."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    by_pattern = F.filter("personal_data", lambda span: span["by_pattern"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("personal_data")).alias("spans"),
    )
