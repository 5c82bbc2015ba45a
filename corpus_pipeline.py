"""From raw documents to packed token sequences, stage by stage.

Every stage takes the documents that the one before has kept.  ``run`` writes
each result to the shared checkpoint folder and reads it again, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.llm.decontaminate import decontaminate
from parkops.llm.jobs import tokenizer_file
from parkops.llm.language import identify_language, learn_languages, least_fits
from parkops.llm.lines import drop_repeated_lines
from parkops.llm.neardups import group_near_duplicates
from parkops.llm.packing import pack_documents
from parkops.session import fresh_subdir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that even the likeliest learned language explains badly.

    How badly is too badly is learned from all labelled documents.  Under 20
    letters tell too little, so such texts stay.  If no document has a label,
    every document with a letter stays.
    """
    model = learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # every text is judged once, for the limits and for the choice; a digest stands for the text, which isn't stored again
    digest, short = F.md5("text"), F.length(F.regexp_replace("text", r"\P{L}", "")) < 20
    path = fresh_subdir(spark, "languages")
    identify_language(docs.select("text", "lang"), model).select("lang", "language", digest.alias("_digest"), short.alias("short")).write.parquet(path)
    judged = spark.read.parquet(path)
    limits = F.create_map(*[F.lit(x) for pair in least_fits(judged, model).items() for x in pair])
    fits = (F.col("language.lang") != "und") & (F.col("short") | (F.col("language.fit") >= F.element_at(limits, F.col("language.lang"))))
    path = fresh_subdir(spark, "unknown-languages")  # read again, so that Spark knows how few they are and needn't shuffle the texts
    judged.where(~fits & F.col("_digest").isNotNull()).select("_digest").distinct().write.parquet(path)
    return docs.where("text IS NOT NULL").join(spark.read.parquet(path), digest == F.col("_digest"), "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occurred before; documents that consist of them go."""
    return drop_repeated_lines(docs).where("length(trim(text)) > 0")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same keep the one with the smallest id; documents without an id stay."""
    kept = group_near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where(F.isnull("doc_id"))).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2,048, a row per piece of a document."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_subdir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
