"""Named queries of the training-text operators: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, decontamination, jaccard_join, language_id, license_scan, lm_scoring, quality_rules, ranked_search, substring_dedup, suffix_dedup, topk_search, url_filter, vector_codes
from larder.session import read_table


#: Which web addresses the corpus may hold: host, beginning of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rank_file() -> str:
    """The multilingual byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    vocabulary = language_id.letter_pieces(byte_bpe.read_ranks(rank_file()))
    model = language_id.fit(docs.where(~held_out), vocabulary)
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others, in steps of 1/64."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint"))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = topk_search.top_k(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings in steps of 1/1024, with what each code and label loses."""
    rows = read_table(spark, tables_dir, "embeddings")
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * 1024) < vector_codes.LARGEST, F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("bigint"))
    vectors = rows.where(F.col("embedding").isNotNull() & fits).select(F.col("vec_id").alias("id"), steps.alias("vector"), "label")
    books = vector_codes.learn(vectors, parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = vector_codes.encode(vectors, books).checkpoint()
    whole = F.when(F.count("error") == F.count("*"), F.expr("try_sum(error)")).alias("label_error")
    labels = codes.groupBy(F.col("label").alias("of")).agg(whole)
    found = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return found.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from three quarters of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = quality_rules.with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    # The join moves the statistics, not the texts.
    score = quality_rules.fit(docs.select("doc_id", "stats").where(~held_out).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of a document that states a licence, with the licence family."""
    docs = read_table(spark, tables_dir, "documents")
    return license_scan.notices(docs, license_scan.fit(docs))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, and where these are."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"), length=50)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under word models of six sevenths of the corpus."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lm_scoring.score(docs, "pmod(crc32(cast(doc_id as string)), 7) != 2").withColumn("held_out", held_out)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that a document with a smaller id has too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = substring_dedup.remove_repeats(docs, length=50)
    blanks = " \t\n\x0b\f\r"
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(blanks)), f"[{blanks}]+", " ")
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the similarity and where it begins."""
    return decontamination.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"), words=3, similarity=Fraction(9, 10))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to read what a corpus knows about it."""
    return ranked_search.top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by the rule for its address or by what such addresses look like."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, tables_dir, "pages"), rules)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them."""
    rows = byte_bpe.encode(read_table(spark, tables_dir, "documents"), rank_file(), decoded=True)
    digests = [F.sha2(F.col(c), 256).alias(name) for c, name in (("packed_ids", "ids_sha256"), ("decoded", "decoded_sha256"))]
    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), *digests)
