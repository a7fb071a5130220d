"""From raw documents to token ids: a training corpus prepared in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  The first four return the columns of ``documents``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, decontamination, jaccard_join, language_id, substring_dedup
from larder.llm.queries import rank_file
from larder.session import fresh_path, read_table

#: A text whose most likely language is less likely than this is in none of the languages.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters and unclear ones go.

    Where no document names its language, there is none to be in: all texts with letters stay.
    """
    model = language_id.fit(docs, language_id.letter_pieces(byte_bpe.read_ranks(rank_file())))
    # The other columns travel in one, so that none of them can clash with a result; the text is sent once.
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row")
    found = language_id.identify(docs.select("text", others), model)
    known = F.lit(model.languages == [language_id.UNKNOWN]) | (F.col("lang_pred") != language_id.UNKNOWN)
    return found.where(known & (F.col("score") >= LEAST_SCORE)).select([c if c == "text" else f"row.`{c}`" for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without words stay."""
    groups = jaccard_join.similar_groups(docs, words=5, similarity=Fraction(4, 5))
    copies = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that one with a smaller id has; those that are nothing else go."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kept = substring_dedup.remove_repeats(rows, length=50).where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return kept.select([new.get(c, F.col(f"row.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document, ready for training."""
    return byte_bpe.encode(docs, rank_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
