"""From raw documents to a training corpus: five stages, each written before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.llm import decontamination, language_id, line_dedup, mixing, simhash
from grainmart.llm.queries import MIXTURE, MIXTURE_BUDGET, table
from grainmart.sources.store import shared_folder

MIN_LANGUAGE_SCORE = 0.1
SHORT_TEXT = 20


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language to the detected one; drop those in no known language.

    Texts too short for a fair score stay if they have a letter.
    """
    found = language_id.detect(F.col("text"), language_id.learn(docs))
    return (docs.withColumn("_found", found)
            .where((F.col("_found.lang") != language_id.UNDETERMINED)
                   & ((F.col("_found.score") >= MIN_LANGUAGE_SCORE) | (F.length("text") < SHORT_TEXT)))
            .withColumn("lang", F.col("_found.lang")).select(*docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut three-line passages that stand earlier in the corpus; drop documents of which nothing is left."""
    return (line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id comes before all others.

    Rows with the same id and text are one document, rows that share only the id are several.
    """
    known = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = simhash.near_duplicates(known, shingle=3, radius=3, id="_key")
    first = groups.where("id = component_id").select(F.col("id").alias("_key")).distinct()
    return known.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats phrases of the benchmark."""
    found = decontamination.contamination(docs, table(spark, sf_dir, "benchmark"), found="_found")
    return found.where(~decontamination.is_contaminated(F.col("_found"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares of the tokens."""
    found = docs.withColumn("_found", mixing.tokens_and_topic(F.col("text")))
    known = found.withColumns({"tokens": F.col("_found.tokens"), "topic": F.col("_found.topic")}).drop("_found")
    return mixing.mix(known, MIXTURE, budget=MIXTURE_BUDGET).where("sampled").drop("sampled")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written below the session's checkpoint folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
