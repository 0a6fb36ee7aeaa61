"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.llm import (
    clustering,
    collocations,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    line_quality,
    mixing,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from grainmart.llm.url_filter import Rule
from grainmart.sources.store import checkpointed

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
#: Exponents that the shares of sources, languages and topics are raised to: large ones shrink, small ones grow.
MIXTURE = {"source": 0.7, "lang": 0.7, "topic": 0.9}
#: Part of all tokens that the mixture has.
MIXTURE_BUDGET = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    found = language_id.detect(F.col("text"), model)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word phrases of the benchmark, and of which items."""
    docs = decontamination.contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return docs.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                       decontamination.is_contaminated(F.col("found")).alias("contaminated"), "found.spans")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, size=13).select(
        "doc_id", "cleaned.n_words", "cleaned.n_removed", F.sha2("cleaned.text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed: by the longest rule that fits, else by its vocabulary."""
    host, path = url_filter.host_and_path(F.col("url"))
    pages = table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"), url_filter.terms(F.col("url")).alias("terms"))
    by_rule = url_filter.longest_rule(F.col("host"), F.col("path"), URL_RULES)
    by_terms = F.when(url_filter.weight(F.col("terms")) >= 1, "block").otherwise("allow")
    return (pages.withColumn("by_rule", by_rule)
            .select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_terms).alias("verdict"), "terms"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page; the costs of tags are learned from the pages that mark their article."""
    pages = table(spark, folder, "pages")
    text = html_text.extract(F.col("html"), html_text.learn_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, its text cleaned line by line first."""
    return line_quality.quality(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance to be sampled, which evens out sources, languages and topics."""
    found = mixing.tokens_and_topic(F.col("text"))
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", found.alias("found"))
    return mixing.mix(checkpointed(docs.select("doc_id", "source", "lang", "found.*")), MIXTURE, budget=MIXTURE_BUDGET)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    machine = toxicity.learn(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.phrases(table(spark, folder, "documents"), min_count=30, top=2000)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every complete embedding, with 40 clusters and five rounds."""
    found = clustering.clusters(table(spark, folder, "embeddings"), n_clusters=40, rounds=5, dimensions=64, scale=256, seed=2)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
