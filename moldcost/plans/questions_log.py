"""Jobs over the question log and name dictionary, of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conditions, logs, readings, resolve, terms
from ..session import work_dir
from ..sources import search_log as log_store
from ..sources.tables import Tables
from .model import CostModel


def _names(t: Tables) -> DataFrame:
    return resolve.master_names(t.factories, t.products, t.customers)


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct logged name mention with its normalised form."""
    return resolve.normalize_mentions(resolve.mention_rows(Tables(spark, base_dir).search_log))


def resolve_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact matches of logged mentions to master names and dictionary aliases."""
    t = Tables(spark, base_dir)
    norm = resolve.normalize_mentions(resolve.mention_rows(t.search_log))
    return resolve.resolve_aliases(norm, _names(t), t.name_aliases)


def resolve_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short-code mentions resolved by pattern to zero-padded master names."""
    t = Tables(spark, base_dir)
    return resolve.resolve_patterns(resolve.normalize_mentions(resolve.mention_rows(t.search_log)), _names(t))


def resolve_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged mention: resolved, needing a choice, or unresolved."""
    t = Tables(spark, base_dir)
    return resolve.resolve_mentions(resolve.mention_rows(t.search_log), _names(t), t.name_aliases)


def suggest_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest master names for each unresolved mention."""
    t = Tables(spark, base_dir)
    resolved = resolve.resolve_mentions(resolve.mention_rows(t.search_log), _names(t), t.name_aliases)
    unresolved = resolved.filter(F.col("status") == "unresolved").select("dim", "mention")
    return resolve.suggest_candidates(unresolved, _names(t))


def alias_suggestions_from_log(spark: SparkSession, base_dir: str, min_requests: int = 5) -> DataFrame:
    """New dictionary aliases proposed from mentions users keep writing but nothing resolves."""
    t = Tables(spark, base_dir)
    names = _names(t)
    resolved = resolve.resolve_mentions(resolve.mention_rows(t.search_log), names, t.name_aliases)
    known = t.name_aliases.select("dim", F.col("alias").alias("mention")).distinct()
    wanted = (resolved.filter((F.col("status") == "unresolved") & (F.col("n_requests") >= min_requests))
                      .join(known, ["dim", "mention"], "left_anti"))
    best = resolve.suggest_candidates(wanted.select("dim", "mention"), names).filter(F.col("position") == 1)
    return (wanted.join(best, ["dim", "mention"], "left")
                  .select("dim", F.col("mention").alias("alias"), F.col("candidate").alias("canonical"), "distance",
                          F.col("n_requests").alias("evidence"), F.lit("log").alias("source")))


def expand_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each interpreted condition's period token as inclusive months, or an error."""
    return conditions.expand_periods(Tables(spark, base_dir).search_log)


def tag_catalog_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric, dimension and comparison words found in each question."""
    return terms.tag_catalog_terms(Tables(spark, base_dir).search_log)


def resolve_term_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metric meant by 原価, 差異 and 予算 in each question."""
    return terms.resolve_term_conflicts(Tables(spark, base_dir).search_log)


def flag_out_of_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions the catalog cannot answer, with the reason."""
    return terms.flag_out_of_scope(Tables(spark, base_dir).search_log)


def validate_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored condition checked against the grammar and limits."""
    t = Tables(spark, base_dir)
    return conditions.validate_conditions(t.search_log, _names(t), t.name_aliases)


def classify_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The query type of each interpreted condition."""
    return conditions.classify_requests(Tables(spark, base_dir).search_log)


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical factory, product and customer names in the cost data, with first and last month."""
    view = CostModel.of(spark, base_dir).view
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(c).alias("name"))
                      for d, c in (("factory", "factory_name"), ("product", "product_name"),
                                   ("customer", "customer_name"))])
    return (view.select("target_month", F.inline(pairs)).filter(F.col("name").isNotNull())
                .groupBy("dim", "name")
                .agg(F.min("target_month").alias("first_month"), F.max("target_month").alias("last_month")))


def tag_period_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period each question asks about, found in its text."""
    return readings.tag_period_words(Tables(spark, base_dir).search_log)


def interpret_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged question read into a condition from its text alone."""
    t = Tables(spark, base_dir)
    return readings.interpret_questions(t.search_log, _names(t), t.name_aliases)


def score_question_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match rate of conditions read from question text against what users confirmed."""
    t = Tables(spark, base_dir)
    return readings.score_question_reading(t.search_log, t.search_choices, _names(t), t.name_aliases)


def mine_search_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly review counts of the question log."""
    return logs.mine_search_log(Tables(spark, base_dir).search_log)


def log_upkeep_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly worklist for the upkeep of dictionary and catalog."""
    t = Tables(spark, base_dir)
    return logs.log_upkeep_detail(t.search_log, t.search_choices)


def search_usage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly usage of question answering."""
    return logs.search_usage_summary(Tables(spark, base_dir).search_log)


def score_interpretations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match rate per condition element of machine readings against confirmations."""
    return logs.score_interpretations(Tables(spark, base_dir).search_log)


def distinct_askers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate weekly distinct askers."""
    return logs.distinct_askers_approx(Tables(spark, base_dir).search_log)


def append_search_log(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append the log records to the stored log once each; returns the stored log."""
    store = store or work_dir(spark, "search-log")
    return log_store.append_search_log(spark, Tables(spark, base_dir).search_log, store)
