"""Reading questions written in free text into conditions, with the catalog and the name dictionary alone.

A question such as 先月 第二工場 P5 原価を製品別に names a period, things to filter by, a metric and a grouping.
Names are looked for first and taken out, so that 工場 in a factory's name does not read as a grouping by factory;
the rest is searched for periods and catalog terms.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog
from ..functions import conditions as cj
from ..functions.periods import add_period
from ..functions.text import ASCII_DIGITS, COMPANY_SUFFIXES, KANJI_DIGITS, nfkc, nfkc_lower
from . import resolve
from .conditions import period_token
from .terms import flag_out_of_scope, meaning_of, terms_in

# Comparison words that hold a period word.
NOT_PERIODS = "前月比|先月と比べて|前年度と比べて"
_MONTH = r"(?:(?<![0-9])(?:[0-9]{4}|[0-9]{2})年)?(?<![0-9])[0-9]{1,2}月"
_HALF = "上半期|下半期|上期|下期"
_LITERALS = {"this_month": "今月|当月", "last_month": "先月|前月", "current_fiscal_year": "今期|今年度|期初から",
             "previous_fiscal_year": "前期|昨年度|前年度"}
# Every period phrase; at each place the longer forms come first.
PERIOD = "|".join([f"{_MONTH}(?:から|〜|~){_MONTH}", f"(?<![0-9])[0-9]{{4}}年度(?:{_HALF})?", _MONTH,
                   "(?:直近|過去|この)(?:[0-9]+か月|半年|1年)", _HALF, *_LITERALS.values()])

#: Names a task can look for; masters are lists that people keep.
MOST_NAMES = 1_000_000
FACTORY_FORM = r"第[0-9]+工場"


def questions(log: DataFrame) -> DataFrame:
    """(request_id, question, today, outcome) from each request's first interpret row."""
    first = F.min_by(F.struct("question", F.to_date("ts").alias("today"), "outcome"), "log_id")
    return log.filter(F.col("stage") == "interpret").groupBy("request_id").agg(first.alias("r")).select("request_id", "r.*")


def _padded(year: Column, month: Column) -> Column:
    return F.format_string("%04d-%02d", year, month)


def add_period_words(df: DataFrame, text: str, today: str) -> DataFrame:
    """Add the period phrase of a text after NFKC, its token, and the token's months, provisional and error.

    The longest phrase counts, then the leftmost; without one the period is last month.  In a range, a start with a
    year is followed by the next such end month; otherwise months are the latest ones, up to the end and to today.
    """
    found = F.regexp_extract_all(F.regexp_replace(text, NOT_PERIODS, " "), F.lit(f"({PERIOD})"), 1)
    longest = F.array_max(F.transform(found, lambda p, i: F.struct(F.length(p).alias("length"), (-i).alias("at"), p.alias("phrase"))))
    df = df.withColumn("phrase", longest["phrase"])

    p = F.col("phrase")
    number = lambda pattern, group=1: F.regexp_extract(p, pattern, group).try_cast("int")
    with_century = lambda year: F.when(year < 100, year + 2000).otherwise(year)
    one = r"(?:([0-9]+)年)?([0-9]+)月"
    two = f"^{one}(?:から|〜|~){one}$"
    month, now = F.month(today), F.year(today)
    first_month, last_month = number(two, 2), number(two, 4)
    first_year, last_year = with_century(number(two, 1)), with_century(number(two, 3))
    last_year = F.coalesce(last_year, first_year + (last_month < first_month).cast("int"), now - (last_month > month).cast("int"))
    first_year = F.coalesce(first_year, last_year - (first_month > last_month).cast("int"))
    half = F.when(p.contains("上"), "H1").otherwise("H2")
    months = F.when(p.endswith("半年"), 6).when(p.endswith("1年"), 12).otherwise(number("([0-9]+)か月"))
    token = F.when(p.isNull(), "last_month")
    for name, words in _LITERALS.items():
        token = token.when(p.isin(*words.split("|")), name)
    token = (token.when(p.rlike(two), F.concat(F.lit("range("), _padded(first_year, first_month), F.lit(","), _padded(last_year, last_month), F.lit(")")))
             .when(p.rlike("年度$"), F.concat(F.lit("fiscal_year("), number("([0-9]+)"), F.lit(")")))
             .when(p.rlike("年度"), F.concat(F.lit("fiscal_half("), number("([0-9]+)"), F.lit(","), half, F.lit(")")))
             .when(p.rlike(f"^(?:{_HALF})$"), F.concat(F.lit("fiscal_half("), half, F.lit(")")))
             .when(p.rlike("^[0-9]+年"), F.concat(F.lit("month("), _padded(with_century(number(one, 1)), number(one, 2)), F.lit(")")))
             .when(p.rlike("^[0-9]+月"), F.concat(F.lit("month("), number("([0-9]+)"), F.lit(")")))
             .otherwise(F.concat(F.lit("last_n_months("), months, F.lit(")"))))
    return add_period(df.withColumn("token", token), "token", today)


def tag_period_words(log: DataFrame) -> DataFrame:
    """The period that each request's question asks about, with its months."""
    asked = questions(log).withColumn("_text", nfkc(F.col("question")))
    return add_period_words(asked, "_text", "today").select(
        "request_id", "phrase", "token", "start_month", "end_month", "provisional", "error")


class NameFinder:
    """Finds names in normalised text: known ones, short codes, and factories by number.

    ``known`` maps normalised names to all (dim, canonical name) they may stand for, ``masters`` holds the (dim,
    name) that exist.  The longest name is taken first, then the leftmost; names neither overlap nor split a number.
    """

    def __init__(self, known: dict[str, set[tuple[str, str]]], masters: set[tuple[str, str]]):
        self.known, self.masters = known, masters
        self.lengths = sorted({len(name) for name in known if name})
        self.begins = {name[0] for name in known if name}
        code = lambda pattern: pattern.strip("^$") + "(?![0-9])"
        self.product, self.customer = (re.compile(code(p)).match for p in (resolve.PRODUCT_PATTERN, resolve.CUSTOMER_PATTERN))
        self.factory = re.compile(FACTORY_FORM).match

    def meaning(self, name: str) -> str | None:
        """The one master name that a name stands for, or None."""
        found = self.known.get(name, set())
        if not found:
            if code := self.product(name):
                found = {("product", resolve.PRODUCT_PREFIX + code[1].zfill(resolve.PRODUCT_DIGITS))} & self.masters
            elif code := self.customer(name):
                found = {("customer", resolve.CUSTOMER_PREFIX + code[1].zfill(resolve.CUSTOMER_DIGITS) + resolve.CUSTOMER_SUFFIX)} & self.masters
        return next(iter(found))[1] if len(found) == 1 else None

    def read(self, text: str) -> tuple[str, list[str], bool]:
        """The text with spaces for names, the master names meant, and whether a name stayed open."""
        splits = lambda a, b: a > 0 and text[a - 1:a + 1].isdigit() or text[b - 1:b + 1].isdigit() and b < len(text)
        spans = []
        for start, character in enumerate(text):
            ends = {m.end() for find in (self.product, self.customer, self.factory) if (m := find(text, start))}
            if character in self.begins:
                ends |= {start + n for n in self.lengths if text[start:start + n] in self.known and start + n <= len(text)}
            spans += [(start - end, start, end) for end in ends if not splits(start, end)]
        taken, meanings = set(), []
        for _, start, end in sorted(spans):
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                meanings.append(self.meaning(text[start:end]))
        rest = "".join(" " if i in taken else c for i, c in enumerate(text))
        return rest, sorted({m for m in meanings if m}), None in meanings


def _name_finder(names: DataFrame, aliases: DataFrame) -> NameFinder:
    rows = resolve.name_keys(names, aliases).limit(MOST_NAMES + 1).collect()
    if len(rows) > MOST_NAMES:
        raise ValueError(f"more than {MOST_NAMES} names and aliases")
    known: dict[str, set[tuple[str, str]]] = {}
    for row in rows:
        known.setdefault(row.normalized, set()).add((row.dim, row.canonical))
    return NameFinder(known, {(r.dim, r.name) for r in names.collect()})


def interpret_questions(log: DataFrame, names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each request's question as a condition: status, metric, period, names, grouping and comparison.

    A question on a topic outside the catalog is unsupported and has no condition.  One with a name that stands for
    no single master name needs a choice.  ``default_used`` tells that an ambiguous metric word had no cue word.
    """
    finder = log.sparkSession.sparkContext.broadcast(_name_finder(names, aliases))

    @F.pandas_udf("rest string, filters array<string>, open boolean")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([finder.value.read(t or "") for t in texts], columns=["rest", "filters", "open"])

    text = nfkc_lower(F.col("question"))
    for suffix in COMPANY_SUFFIXES:
        text = F.replace(text, F.lit(suffix), F.lit(""))
    asked = questions(log).withColumn("_names", read(F.translate(text, KANJI_DIGITS, ASCII_DIGITS))).withColumn("_rest", F.col("_names.rest"))
    tagged = add_period_words(asked.select("*", *terms_in(F.col("_rest"))), "_rest", "today")
    tagged = tagged.withColumn("_meaning", meaning_of(F.col("m.term"), F.col("_rest")))
    tagged = tagged.join(flag_out_of_scope(log).select("request_id", "grp"), "request_id", "left")
    known = F.col("grp").isNull()
    columns = {"metric": F.coalesce("_meaning.metric", "m.id"), "default_used": F.coalesce("_meaning.default_used", F.lit(False)),
               "token": F.col("token"), "start_month": F.col("start_month"), "end_month": F.col("end_month"),
               "filters": F.col("_names.filters"), "group_by": F.col("dims"), "compare": F.coalesce("_meaning.compare", "c.id")}
    status = F.when(~known, "unsupported").when(F.col("_names.open"), "needs_choice").otherwise("ok")
    return tagged.select("request_id", status.alias("status"), *(F.when(known, c).alias(n) for n, c in columns.items()))


def _confirmed_names(confirmed: DataFrame, choices: DataFrame, names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per request with filters: the master names confirmed, null when one stayed open."""
    f = F.col("f")
    mentions = confirmed.select("request_id", F.explode(cj.array_field(F.col("cond"), "filters")).alias("f")).select(
        "request_id", cj.string_field(f, "dim").alias("dim"), cj.string_field(f, "value").alias("mention"))
    resolved = resolve.resolve_values(mentions.filter(F.col("dim").isin(*catalog.FILTER_DIMS) & F.col("mention").isNotNull()), names, aliases)
    picked = choices.groupBy("request_id", "dim", "mention").agg(F.max_by("canonical", "chosen_at").alias("picked"))
    name = F.coalesce("canonical", "picked")
    return (mentions.join(resolved, ["dim", "mention"], "left").join(picked, ["request_id", "dim", "mention"], "left")
            .groupBy("request_id").agg(F.when(F.count(F.lit(1)) == F.count(name), F.array_sort(F.collect_set(name))).alias("names"), F.lit(True).alias("filtered")))


def score_question_reading(log: DataFrame, choices: DataFrame, names: DataFrame, aliases: DataFrame) -> DataFrame:
    """How often reading questions with catalog and dictionary gives what users confirmed, for each element.

    The status is compared for all requests, the rest for those that neither side calls unsupported and that have a
    confirmed condition.  ``default_used`` tells how often users kept a metric that was chosen by default.
    """
    first = F.min_by(cj.parse(F.col("condition_json")), "log_id")
    confirmed = log.filter(F.col("stage") == "confirm").groupBy("request_id").agg(first.alias("cond")).filter(cj.is_object(F.col("cond")))
    read = interpret_questions(log, names, aliases).join(questions(log).select("request_id", "outcome", "today"), "request_id")
    both = read.join(confirmed, "request_id", "left").join(_confirmed_names(confirmed, choices, names, aliases), "request_id", "left")
    both = add_period(both.withColumn("c_token", period_token(F.col("cond"))), "c_token", "today", "c_")

    cond = F.col("cond")
    compared = cond.isNotNull() & (F.col("status") != "unsupported") & (F.col("outcome") != "unsupported")
    groups = F.array_sort(F.array_distinct(F.coalesce(F.try_variant_get(cond, "$.group_by", "array<string>"), F.array().cast("array<string>"))))
    compare = cj.string_field(cond, "compare")
    kept_metric = F.col("metric").eqNullSafe(cj.string_field(cond, "metric"))
    names_meant = F.when(F.col("filtered"), F.col("names")).otherwise(F.array().cast("array<string>"))
    elements = {
        "status": (F.lit(True), F.col("status") == F.col("outcome")),
        "metric": (compared, kept_metric),
        "period": (compared, (F.col("start_month") == F.col("c_start_month")) & (F.col("end_month") == F.col("c_end_month"))),
        "filters": (compared, F.col("filters") == names_meant),
        "group_by": (compared, F.col("group_by") == groups),
        "compare": (compared, F.col("compare").eqNullSafe(F.when(compare != "none", compare))),
        "default_used": (compared & F.col("default_used"), kept_metric),
    }
    counts = both.agg(*(c.alias(f"{kind}_{name}") for name, (used, same) in elements.items()
                        for kind, c in (("compared", F.count_if(used)), ("matched", F.count_if(used & same)))))
    rows = counts.select(F.inline(F.array(*(F.struct(F.lit(n).alias("element"), F.col(f"compared_{n}").alias("compared"), F.col(f"matched_{n}").alias("matched"))
                                            for n in elements))))
    return rows.withColumn("rate", F.when(F.col("compared") > 0, F.col("matched") / F.col("compared")))
