"""The corpus operators applied to whole tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import (
    fertility, lexical, lines, neighbours, packing, pii, setjoin, sharding, simhash, toxicity, transducer, warc,
)
from salesframe.llm.common import corpus_table
from salesframe.session import fresh_dir


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: 3-word shingles, fingerprints within 3 bits."""
    found = simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle=3, bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards of equal row counts."""
    return sharding.shard_documents(corpus_table(spark, folder, "documents"), shards=24)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from all fitting: a third of the ids, by their CRC-32."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    docs, labels = (corpus_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "passages")


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether a public vocabulary fits it as it fits its language."""
    return fertility.judge(corpus_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms near it that disclose it."""
    found = pii.find(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in pii.KINDS], F.sha2(pii.digest("base"), 256).alias("base_sha256"),
                        pii.digest("spans").alias("spans"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return transducer.encoded(corpus_table(spark, folder, "documents"))


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences in token-budget batches of least padding."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat another line of the corpus, and what they repeat."""
    found = lines.deduplicated(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"), "repeats")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back from them."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(corpus_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document whose 3-word shingles overlap by 90 % or more, directly or by a chain."""
    return setjoin.similar_documents(corpus_table(spark, folder, "documents"), shingle=3, percent=90)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see which items the corpus gives away."""
    return lexical.top_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"), k=10)
