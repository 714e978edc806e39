"""Prepares a document corpus for training: toxic texts out, repeats out, personal data masked, batches packed.

Each stage takes the documents that its predecessor kept, as they were written, so a stage
can be run again on its own. ``run`` applies all stages to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import lines, packing, pii, simhash, toxicity
from salesframe.llm.common import corpus_table, stored, unused
from salesframe.llm.queries import held_out

#: Documents with at least this toxicity score go.
TOXIC = 0.7


def _changed(docs: DataFrame, before: DataFrame) -> DataFrame:
    """Documents with new texts, their character counts brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*before.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic passages, by a model fitted on the folder's labels.

    Null and empty texts stay. Rows of equal id and text go or stay together.
    """
    own, key = unused(docs, "_id", "_key")
    model = toxicity.fit(docs, corpus_table(spark, folder, "labels").where(~held_out()))
    toxic = toxicity.score(docs, model).where(F.col("score") >= TOXIC).select(F.col("doc_id").alias(own), F.col("text_key").alias(key))
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(key))  # ids may be null or repeated
    return docs.join(stored(toxic, "toxic"), same, "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every line kept once in the corpus.

    Null texts stay null, texts of repeats only become empty, and rows of equal id and text stay alike.
    """
    return _changed(lines.deduplicated(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, fingerprints within 3 bits.

    Of repeated rows one stays, whether they have an id or not. Null and empty texts are one group.
    """
    return simhash.first_of_each(docs, shingle=3, bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it masked. Null and empty texts stay as they are."""
    return _changed(pii.sanitised(docs), docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' sequences in token-budget batches of least padding; documents without tokens have no batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each stage's result written before the next."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
