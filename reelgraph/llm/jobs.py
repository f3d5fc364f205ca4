"""Jobs over a folder of tables: each takes (spark, data_dir) and returns its whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import (decontaminate, jaccard_join, near_copies, packing, personal_data, phrases, quality_model, quality_rules,
                           repeated_text, secret_scan, token_counts, word_runs)

#: Tokenizer file used for packing, in the folder named by TOKENIZER_DIR.
PACKING_TOKENIZER = "word_bpe_49k.json"
#: Model file whose pieces and scores are the unigram vocabulary of the token counts.
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and host-aware verdict of every document."""
    return quality_rules.host_quality(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "severity", "host_rate")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 percent of four-word shingles in common, directly or over others."""
    return jaccard_join.jaccard_components(read(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage that holds it."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model that never sees the labels of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents")
    model = quality_model.fit_quality(docs, read(spark, data_dir, "labels").where(~held_out), metadata=("n_chars",))
    return quality_model.score_quality(docs, model, metadata=("n_chars",)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vocabulary pieces in every document."""
    pieces = token_counts.sentencepiece_vocabulary(tokenizer_path(COUNTING_VOCABULARY))
    return token_counts.count_tokens(read(spark, data_dir, "documents"), pieces)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    return repeated_text.remove_repeats(read(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible credential in every document, by its place and hash, with the forest's verdict."""
    return secret_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability",
        "is_secret")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return (personal_data.find_personal_data(read(spark, data_dir, "documents"))
            .withColumn("spans", personal_data.spans_text()))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of words in each text, the longest one, and checksums of all runs and of the words left."""
    found = word_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div (-longest.period)").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def phrases_of_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))


def signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by MinHash signatures: 80 percent of four-word shingles in common."""
    return near_copies.near_copies(read(spark, data_dir, "documents"), width=4, percent=80)
