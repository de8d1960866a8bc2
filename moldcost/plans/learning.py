"""Learning which catalog metric a question means, from the questions users confirmed.

A Spark ML pipeline: character uni-, bi- and tri-grams of the normalised question plus
the catalog tagger's metric guess as extra tokens, hashed into a sparse vector, and a
multinomial logistic regression.  Training and prediction are distributed; the only
things collected are the model's per-class statistics, whose size is fixed by the
number of metrics and hash buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions import conditions as cj
from ..functions.text import nfkc
from ..operators.terms import resolve_term_conflicts, tag_catalog_terms
from ..sources.tables import Tables

HOLDOUT_MODULUS = 5
HASH_BUCKETS = 1 << 14


def labelled_requests(log: DataFrame) -> DataFrame:
    """(request_id, label, question) for requests whose confirmed condition names a catalog metric."""
    confirm = (log.filter(F.col("stage") == "confirm").dropDuplicates(["log_id"])
                  .withColumn("cond", cj.parse(F.col("condition_json")))
                  .filter(cj.is_object(F.col("cond")))
                  .withColumn("label", cj.string_field(F.col("cond"), "metric"))
                  .filter(F.col("label").isin(*catalog.METRIC_IDS))
                  .groupBy("request_id").agg(F.min_by("label", "log_id").alias("label")))
    questions = log.groupBy("request_id").agg(F.min_by("question", "log_id").alias("question"))
    return confirm.join(questions, "request_id")


def question_features(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Tokens per request: characters of the normalised question and the catalog tagger's guess."""
    tags = tag_catalog_terms(log).select("request_id", F.col("metric").alias("tag_metric"))
    conflicts = resolve_term_conflicts(log).select("request_id", F.col("metric").alias("conflict_metric"))
    out = (requests.join(tags, "request_id", "left").join(conflicts, "request_id", "left")
                   .withColumn("text", F.lower(nfkc(F.col("question")))))
    guess = F.coalesce(F.col("conflict_metric"), F.col("tag_metric"), F.lit("none"))
    return (out.withColumn("chars", F.filter(F.split(F.col("text"), ""), lambda c: c != ""))
               .withColumn("guess", F.array_repeat(F.concat(F.lit("tag:"), guess), 10)))


def learn_metric(log: DataFrame) -> DataFrame:
    """Fit on requests not held out; predict the metric of held-out labelled requests."""
    labelled = question_features(log, labelled_requests(log))
    held_out = F.col("request_id") % HOLDOUT_MODULUS == 0
    train, test = labelled.filter(~held_out), labelled.filter(held_out)
    stages = [
        NGram(n=2, inputCol="chars", outputCol="bi"),
        NGram(n=3, inputCol="chars", outputCol="tri"),
    ]
    pre = Pipeline(stages=stages)
    pre_model = pre.fit(train)

    def tokens(df: DataFrame) -> DataFrame:
        return pre_model.transform(df).withColumn("tokens", F.concat("chars", "bi", "tri", "guess"))

    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS)
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            regParam=0.05, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[indexer, tf, lr]).fit(tokens(train))
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_metric", labels=labels)
    predicted = back.transform(model.transform(tokens(test)))
    return predicted.select("request_id", "predicted_metric")


def learn_metric_from_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted catalog metric for each held-out labelled request of the question log."""
    return learn_metric(Tables(spark, base_dir).search_log)


def holdout_accuracy(log: DataFrame) -> DataFrame:
    """Share of held-out labelled requests whose predicted metric equals the confirmed one."""
    truth = labelled_requests(log).select("request_id", "label")
    pred = learn_metric(log)
    return (pred.join(truth, "request_id")
                .agg(F.avg((F.col("predicted_metric") == F.col("label")).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("held_out")))


