"""From raw documents to a training corpus: five stages, each over all that the one before kept.

``STAGES`` lists them by name.  A stage takes the session, the documents and the folder of the other tables,
and returns documents; ``run`` applies them in order and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moldcost.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from moldcost.llm.queries import SHARDS, trusted_documents
from moldcost.llm.tables import read, staged


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return quality_classifier.keep_good(docs, trusted_documents(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and bring each shard's documents together."""
    return sharding.lay_out(docs, SHARDS, "doc_id")


STAGES = [
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
