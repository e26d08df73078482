"""The corpus operators applied to whole tables of documents and pages.

Each query takes the session and the folder that holds the tables, and returns one
row for each row of its table, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.llm import alignment, bpe, exact, html_text, language, metric_join, near, packing, quality, repeats, urls, winnow
from stammwerk.operators.graph import materialize

#: The split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which sites may be used: the longest rule that fits decides.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in the tokenizer folder, which TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level BPE tokenizer and the sentencepiece model in the tokenizer folder."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
            return first.read(), second.read()


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of ids and bytes."""
    ranks = read_ranks()
    encoded = bpe.encode(_table(spark, sf_dir, "documents"), ranks, SPLIT_PATTERN)
    decoded = bpe.decode(encoded, ranks, SPLIT_PATTERN)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of all documents, which no language model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language by a model of three quarters of them."""
    docs = _table(spark, sf_dir, "documents")
    predicted = language.predict(docs, language.train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens`` of every document, written once so that it is encoded once."""
    return materialize(bpe.encode(docs, read_ranks(), SPLIT_PATTERN).select("doc_id", "n_tokens"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(token_counts(_table(spark, sf_dir, "documents")))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the site rules and its other addresses."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return urls.judge_urls(_table(spark, sf_dir, "pages"), rules)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact.exact_duplicates(_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents that share four fifths of their four-word shingles."""
    return near.near_duplicates(_table(spark, sf_dir, "documents"), words=4, similarity=0.8)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade every document: 0 toxic, 1 of low quality, 2 good."""
    docs = _table(spark, sf_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = _table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality.grade(docs, quality.train(docs, ratings), wanted=2)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document what repeats earlier text."""
    cut = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda done, span: done + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fingerprint_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare every document's fingerprint with that of an edited copy and of the next one.

    The edited copy ends with the beginning of the next document instead of its own
    last quarter. One row for each row of the table. If several rows have the next id,
    the text that sorts first as far as it is needed stands for them. A document without
    an id has no next one and is left out.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = winnow.with_fingerprint(docs.where("doc_id is not null"), "text", "marks")
    lengths = docs.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.length("text")).alias("n"))
    wanted = materialize(winnow.followers(docs).join(lengths, "id").select("id", "next_id", F.expr("n div 4").alias("tail")))
    # What a document needs of the next one is cut there, so no text travels whole for it.
    after = texts.join(wanted, F.col("doc_id") == F.col("next_id")).select(
        "id", F.struct(F.expr("substring(text, 1, int(tail))").alias("head"), winnow.hashes(F.col("marks")).alias("marks")).alias("next")
    )
    both = texts.join(after.groupBy("id").agg(F.min("next").alias("next")), F.col("doc_id") == F.col("id"))
    edited = F.expr("concat(substring(text, 1, int(length(text) - length(text) div 4)), substring(next.head, 1, int(length(text) div 4)))")
    both = winnow.with_fingerprint(both.withColumn("edited", edited), "edited", "edited_marks")
    both = both.withColumn("own", winnow.hashes(F.col("marks")))
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        winnow.as_text(F.col("marks")).alias("fingerprint"),
        winnow.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        winnow.likeness(F.col("own"), winnow.hashes(F.col("edited_marks"))).alias("near_edited"),
        winnow.likeness(F.col("own"), F.col("next.marks")).alias("near_next"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, sf_dir, "pages")
    texts = html_text.extract(pages, html_text.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(docs: DataFrame) -> DataFrame:
    """Align two tokenizers on every text, with a digest of the groups, and score the links."""
    first, second = read_tokenizers()
    sizes = alignment.vocabulary_sizes(first, second)
    aligned = alignment.align(docs, first, second)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = alignment.score(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), *sizes)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers on every document."""
    return token_alignment(_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the documents whose four-word shingles agree to 85 % or more."""
    return metric_join.similar_documents(_table(spark, sf_dir, "documents"), words=4, similarity=0.85)
