"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns the documents it
keeps, with the columns of the ``documents`` table; the last one returns the
sequences. Stages are written and read again in between, so a stage reads exactly
what the one before it kept, and a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.llm import exact, language, near, packing, queries, repeats
from stammwerk.operators.graph import materialize


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``, each id once."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, and name the language of the others.

    Rejected are texts without a letter. A missing label in ``lang`` is filled with the
    predicted language, which is ``und`` if no document has a label; labels that exist stay.

    The next stages tell documents by their id. Where several texts share one, a single text
    keeps it; the others, and texts without an id, get a negative one made from id and text.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    keyed = written.select(F.struct("doc_id", "row_key").alias("key"), "text")
    found = language.predict(keyed, language.train(docs), id_col="key")
    found = materialize(found.select("key.*", "lang_pred").dropDuplicates(["row_key"]))
    owners = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("row_key").alias("row_key"))
    owners = owners.select("row_key", F.lit(True).alias("keeps_id"))
    named = written.join(found.select("row_key", "lang_pred"), "row_key").join(owners, "row_key", "left")
    new_id = F.col("row_key").bitwiseOR(F.lit(-(2**63)))
    named = named.withColumn("doc_id", F.when(F.col("keeps_id"), F.col("doc_id")).otherwise(new_id))
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _only(docs, exact.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return _only(docs, near.near_duplicates(docs, words=5, similarity=0.8).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text, and drop documents of which nothing is left.

    A character that a cut has split is left out.
    """
    cut = repeats.remove_repeats(docs).select("doc_id", repeats.as_text(F.col("kept_bytes")).alias("kept_text"))
    left = docs.join(cut.where("kept_text <> ''"), "doc_id").withColumn("text", F.col("kept_text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all tokens of the documents into training sequences."""
    return packing.pack(queries.token_counts(docs))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
