"""Monthly report jobs of ``(spark, base_dir)``: report rows, factory totals, figures, alerts, extract.

Jobs that must leave results behind write them under ``out_dir`` (by default a fresh
folder under the session's checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import lit_date
from ..operators import report
from ..session import work_dir
from ..sources.store import replace_partition
from .model import CostModel, with_year_before


def _model(spark: SparkSession, base_dir: str, month: date) -> CostModel:
    """The cost model of a month and the same month a year earlier."""
    return CostModel.of(spark, base_dir, periods=with_year_before(month, month))


def worst_n_by_factory(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                       n: int = 10) -> DataFrame:
    """Each factory's largest budget overruns of the month, by rank, in report units."""
    return report.worst_n_by_factory(_model(spark, base_dir, month).mart_measures, month, n)


def factory_summary(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH) -> DataFrame:
    """Per factory: counts and totals of the month in report units."""
    return report.factory_summary(_model(spark, base_dir, month).mart, month)


def format_report_figures(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH) -> DataFrame:
    """Every quotable figure of the month wrapped in its cell marker."""
    model = _model(spark, base_dir, month)
    worst = report.worst_n_by_factory(model.mart_measures, month, 10)
    return report.format_report_figures(worst, report.factory_summary(model.mart, month))


def threshold_alerts(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                     threshold: float = 0.05, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Alerts for factories past the variance-rate threshold; written under ``out_dir`` by month."""
    out_dir = out_dir or work_dir(spark, "alerts")
    alerts = report.threshold_alerts(_model(spark, base_dir, month).mart, month, threshold, n)
    stored = replace_partition(alerts, out_dir, month.isoformat())
    return stored.select("factory_code", "factory_name", "factory_rate", "rank", "product_code", "variance_amount")


def outbound_extract(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                     out_dir: str | None = None) -> DataFrame:
    """The month's worst rows and factory totals with personal names coded; written for the month only."""
    out_dir = out_dir or work_dir(spark, "outbound")
    model = _model(spark, base_dir, month)
    worst = report.worst_n_by_factory(model.mart_measures, month, 10)
    extract = report.outbound_extract(model.mart, worst, model.t.products, model.t.customers, month)
    return replace_partition(extract, out_dir, month.isoformat())
