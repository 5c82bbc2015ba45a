"""Jobs over a folder of corpus tables: each reads its tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.llm.decontaminate import find_leaks
from parkops.llm.language import identify_language, learn_languages
from parkops.llm.licenses import NOTICES, PHRASES, find_licenses
from parkops.llm.lines import drop_repeated_lines
from parkops.llm.loops import collapse_loops, find_loops
from parkops.llm.mixing import mix_sources
from parkops.llm.neardups import group_near_duplicates
from parkops.llm.packing import pack_documents
from parkops.llm.phrases import mine_phrases
from parkops.llm.repeats import remove_repeats
from parkops.llm.shards import write_shards
from parkops.llm.vectors import link_vectors
from parkops.session import fresh_subdir


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens, a row per piece."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file())


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in 10-word windows of benchmark items, and which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    words = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, span: n + span.beyond - span.first)
    return found.select("doc_id", "leaks.n_words", words.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.size("leaks.spans") > 0).alias("contaminated"))


def run_find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licenses that it names in a phrase or a whole notice.

    The score nears 1 with the length of the longest wording found: half a
    point for four words, half of the rest for the next four.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(documents, PHRASES + NOTICES)
    phrases = F.filter("licenses.matches", lambda m: m.template < len(PHRASES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    longest = F.coalesce(F.array_max(F.transform("licenses.matches", lambda m: m.beyond - m.first)), F.lit(0))
    starts = F.transform(phrases, lambda m: m.first)
    return found.select("doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("licenses.matches")).alias("labels"), (1 - F.pow(F.lit(0.5), longest / 4)).alias("score"))


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; the rest is held out to measure accuracy."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(documents.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def run_drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of three or more lines that occurred before, with counts of lines."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), counts=True)


def run_group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped where their sets of five-word shingles agree to 85 % or more."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)


def run_write_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens written in training order to a new shared folder; returns the index of the sequences."""
    folder = fresh_subdir(spark, "training-shards")
    folder = folder if ":" in folder else f"file://{folder}"
    return write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file(), folder, key=1)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that the corpus had before."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors grouped where their cosine is 0.9 or more, with the number of links of each."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def run_mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half as many words again as the documents have, mixed from sources that weigh 5, 2 and 1 in turn; words taken per document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # a row per source
    weights = documents.select("source").distinct().select("source", F.element_at(F.array(F.lit(1), F.lit(5), F.lit(2)), nth % 3 + 1).alias("weight"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda n, take: n + take.beyond - take.first)
    return mix_sources(documents, weights, block=64).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def digest_loops(documents: DataFrame) -> DataFrame:
    """Per document its runs of repeated words, the one with most periods in full, and the text without the repeats."""
    found = find_loops(documents)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)), "\n")
    return (collapse_loops(found).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.concat(listed, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
