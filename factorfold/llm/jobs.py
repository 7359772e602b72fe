"""Ready-to-run text jobs: each applies one operator to a whole table under a folder.

Every function takes (spark, tables folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.llm import recursive_bpe
from factorfold.llm.alignment import alignment_strength
from factorfold.llm.bpe import decode, encode
from factorfold.llm.common import id_share, read_table
from factorfold.llm.exact_dedup import exact_duplicates
from factorfold.llm.language import language
from factorfold.llm.language import train as train_languages
from factorfold.llm.licences import licences
from factorfold.llm.licences import train as train_licences
from factorfold.llm.neighbours import nearest
from factorfold.llm.packing import pack
from factorfold.llm.quality import quality_score, train
from factorfold.llm.secret_scan import secret_spans
from factorfold.llm.sharding import assign_shards
from factorfold.llm.simhash import near_duplicates


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, access identifiers, keys and linked credentials."""
    return secret_spans(read_table(spark, tables, "documents"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts (white space aside) stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, tables, "documents"), words=4, radius=4)


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document as packed for training, with a checksum of its tokens."""
    return pack(read_table(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is good, learned without the third of ids held out."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = id_share("doc_id", 3) == 1
    model = train(docs, labels.filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """A shard and a place in it for each document, with near-equal bytes per shard.

    A document's size is its text in UTF-8 and one byte more; equal texts lie together.
    """
    text = F.col("text")
    rows = read_table(spark, tables, "documents").select(
        F.col("doc_id").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, by inner product."""
    vectors = read_table(spark, tables, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and checksum of each document, and the checksum of its text decoded again."""
    return decode(encode(read_table(spark, tables, "documents"))).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual their linked tokens are in the corpus."""
    return alignment_strength(read_table(spark, tables, "documents"))


def document_tokens_by_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and checksums of ids and decoded bytes of each document, multilingual vocabulary."""
    found = recursive_bpe.decode(recursive_bpe.encode(read_table(spark, tables, "documents")))
    ids = F.btrim(F.to_json("token_ids"), F.lit("[]"))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of each document, learned without the quarter of ids held out."""
    docs = read_table(spark, tables, "documents")
    held_out = id_share("doc_id", 4) == 2
    found = language("text", train_languages(docs.filter(~held_out)))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families that each document names; an empty list where it names none."""
    docs = read_table(spark, tables, "documents")
    found = licences(docs, train_licences(docs)).select("doc_id", "family")
    return (found.union(docs.select("doc_id", F.lit(None).cast("string"))).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("family")).alias("families"),
                 F.count("family").alias("n_notices")))
