"""Approximate quantiles within their error bound, and held-out accuracy of the metric learner."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from moldcost.functions.dates import fiscal_year
from moldcost.operators import analysis
from moldcost.plans import learning
from moldcost.plans.model import CostModel
from moldcost.sources.tables import Tables


def test_lot_cost_quantiles_within_rank_error(spark, odd_dir):
    m = CostModel.of(spark, odd_dir)
    got = {(r.product_code, r.fiscal_year): r for r in analysis.lot_cost_per_kg_quantiles(m.lots, m.bookings).collect()}
    cost = m.bookings.groupBy("lot_id").agg(F.sum("amount").alias("c"))
    lots = (m.lots.filter("qty_kg > 0").join(cost, "lot_id")
            .select("product_code", fiscal_year(F.col("target_month")).alias("fy"),
                    (F.col("c").cast("double") / F.col("qty_kg").cast("double")).alias("v")).collect())
    values = defaultdict(list)
    for r in lots:
        values[(r.product_code, r.fy)].append(r.v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].lots == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_metric_learner_held_out_accuracy(spark, data_root):
    log = Tables(spark, f"{data_root}/sf0.01").search_log
    acc = learning.holdout_accuracy(log).first()
    assert acc.held_out > 50
    assert acc.accuracy >= 0.8


def test_learner_predicts_only_held_out_requests(spark, odd_dir):
    out = learning.learn_metric_from_questions(spark, odd_dir).collect()
    assert out and all(r.request_id % learning.HOLDOUT_MODULUS == 0 for r in out)
