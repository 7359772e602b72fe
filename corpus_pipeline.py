"""From raw documents to training sequences, one stage after another.

Each stage takes (spark, docs, tables folder), works on all that the stage before
it kept, and is written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.llm.common import id_share, read_table
from factorfold.llm.exact_dedup import WHITE_SPACE, exact_duplicates
from factorfold.llm.packing import pack
from factorfold.llm.quality import quality_score, train
from factorfold.llm.secret_scan import redact_secrets
from factorfold.llm.simhash import near_duplicates
from factorfold.session import checkpoint_root, remove_folder


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id is in `chosen`; a null id is an id like any other."""
    rows, ids = docs.select(F.struct("*").alias("doc")), chosen.select(F.col("doc_id").alias("id"))
    return rows.join(ids, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left_semi").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model finds good; it never learns from the ids held out."""
    labels = read_table(spark, tables, "labels").filter(id_share("doc_id", 3) != 1)
    return docs.filter(quality_score("text", train(docs, labels)) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The longest original of each group of texts that are equal without white space.

    Rows that share a doc_id are told apart by their texts, and one of equal ones stays.
    """
    found = exact_duplicates(docs)
    times = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    if times.filter("rows > 1").isEmpty():
        return _only(docs, times.filter("kept"))
    bare = F.translate(F.coalesce("doc.text", F.lit("")), WHITE_SPACE, "")
    again = (_only(docs, times.filter("kept and rows > 1")).select(F.struct("*").alias("doc"))
             .groupBy(F.col("doc.doc_id").alias("id"), F.sha2(bare, 256).alias("digest"))
             .agg(F.max_by("doc", F.coalesce(F.length("doc.text"), F.lit(0))).alias("doc")))
    stays = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    return _only(docs, times.filter("kept and rows = 1")).unionByName(
        again.join(found.filter("kept"), stays, "left_semi").select("doc.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id, or any if ids repeat."""
    key = F.col("doc_id")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs, key = docs.dropDuplicates(["doc_id", "text"]), F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), words=4, radius=4)
    stays = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(stays, F.col("key").eqNullSafe(F.col("id")), "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets masked and the character count brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, none across documents."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences from the documents under `tables`.

    They stay in a folder of this run under `spark.checkpoint.dir`, with one folder for each length,
    from which a batch takes its sequences.  What earlier stages wrote goes once it is no longer read.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4()}"
    docs = read_table(spark, tables, "documents")
    before = None
    for name, stage in STAGES:
        found = stage(spark, docs, tables)
        by_length = ["length"] if stage is pack_sequences else []
        found.write.partitionBy(*by_length).parquet(f"{folder}/{name}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{name}").select(found.columns)
        if before:
            remove_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
