"""Jobs of ``(spark, base_dir)`` that apply the text operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe_transducer,
    collocations,
    decontamination,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    source_divergence,
    token_shards,
)
from .tables import read, staged

SHARDS = 40


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in one of 40 shards by its id and number each shard's documents.

    ``grown_shard`` is the shard it would have with one shard more.
    """
    docs = read(spark, base_dir, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(SHARDS, "doc_id").alias("shard"),
        sharding.shard_of(SHARDS + 1, "doc_id").alias("grown_shard"))
    slotted = sharding.with_slots(staged(placed, "shards"), "shard", "doc_id", "text_crc32", "size")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def find_contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report each document's words that repeat benchmark passages, and the items they come from.

    ``contaminated`` marks documents with at least a twentieth of their words in such passages.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_matches(docs, read(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name for each document the smallest id that links of at least 85% similarity lead to."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(docs, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give each document the words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from it."""
    docs = read(spark, base_dir, "documents").select("doc_id", "source", mixing.count_words("text").alias("size"))
    docs = staged(docs, "sizes")
    mixed = mixing.with_plan(docs, mixing.plan_mix(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")


def judge_document_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and reject robust outliers.

    Very short texts and texts that mostly repeat themselves fail without regard to the others.
    """
    docs = read(spark, base_dir, "documents")
    stats = staged(docs.select("doc_id", "lang", "source", quality_rules.text_statistics("text").alias("s"))
                   .select("doc_id", "lang", "source", "s.*"), "statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.with_distance(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("distance") <= quality_rules.FARTHEST)).alias("kept"), "distance")


def find_document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the places of secrets in every document: known forms, and strings that look random."""
    docs = read(spark, base_dir, "documents")
    found = docs.select("doc_id", secrets.known_secrets("text").alias("known"), secrets.random_secrets("text").alias("random"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(form.kind) for form in secrets.FORMS),
        F.sha2(F.encode(secrets.written(F.col("known")), "UTF-8"), 256).alias("base_sha256"),
        secrets.written(F.array_sort(F.concat("known", "random"))).alias("spans"))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of documents that people marked as good and not toxic."""
    return read(spark, base_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def classify_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every document's perplexity under a model of trusted text, and whether it stays."""
    return quality_classifier.classify(read(spark, base_dir, "documents"), trusted_documents(spark, base_dir), ["doc_id", "lang"])


def order_documents_for_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn all documents into token sequences at random, fixed slots of binary shards.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = token_shards.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_shards.training_order(read(spark, base_dir, "documents"), ranks)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary, decode the ids again, and give both as digests.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = token_shards.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe_transducer.encode_texts(read(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    ids = encoded.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return bpe_transducer.decode_tokens(ids, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def find_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the 2,000 best phrases of two to four words of every language."""
    return collocations.collocations(read(spark, base_dir, "documents"))


def compare_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank every source's distance to the others of its language, and the ten terms that mark it most."""
    return source_divergence.source_divergence(read(spark, base_dir, "documents"))
