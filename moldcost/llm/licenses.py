"""Finding the licence of every file from headers, licence files and the folders above.

Parts that speak of a licence are compared with notices and full licence texts: both become sparse TF-IDF vectors
over words and word pairs, and a join on terms gives their cosine.  The parts are the whole text where it may be a
licence, blocks between empty lines, such as the notice at the head of a source file, and single lines.  A file's own
licence is the best match of its largest parts that match.  A file that is a licence text, or mostly lines that name
one, is a licence file, and its licence also holds for its folder.  A file without a
licence takes that of the nearest folder above that has one, found by joining paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .license_notices import templates as known_templates
from .tables import staged

#: What every known wording and licence text holds.
CUE = r"(?i)licen[sc]e|SPDX|permission|redistribut|creative commons|GPL|CC[ -]BY|CC0"
#: Of 1,156 lines of source and read-me files that speak of licences without naming one, 1 reaches this; of 131 that name one, 94 do.
LEAST_COSINE = 0.5
#: The same for blocks of several lines (47 of 688 without a licence's name reach it; the best are licence texts) and for
#: whole texts (192 licence files of packages reach 0.94 at least).
LEAST_BLOCK, LEAST_WHOLE = 0.6, 0.8
#: Share of a text in lines with a cue from which it may be a licence; every full licence text has more.
CUED_SHARE = 0.1
#: Share of a text in licence lines from which the file is a licence file.
LICENSE_FILE_SHARE = 0.3
FILE_NAMES = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


def _terms(text: Column) -> Column:
    """Words and pairs of neighbouring words, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)
    return F.transform(F.array(words), lambda w: F.concat(w, F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))))[0]


def _weights(texts: DataFrame, key: list[str], idf: DataFrame | None, total: int) -> DataFrame:
    """Unit TF-IDF vectors in rows: the key, term and weight.  A term that no template has weighs as little as one that all have."""
    counts = texts.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    common = F.coalesce("templates", F.lit(total))
    weighted = counts.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("n") * (F.log((total + 1) / (common + 1)) + 1))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*key)))
    return weighted.select(*key, "term", (F.col("weight") / length).alias("weight"))


def match_templates(lines: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Best licence of each text in ``lines`` (a table with ``line`` and a ``key`` of its own for each): key, license, cosine.

    Ties go to the licence that comes first by name.  Texts under ``least`` are left out.
    """
    spark, templates = lines.sparkSession, templates or known_templates()
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, text string")
    known = known.withColumn("terms", _terms(F.col("text")))
    idf = known.select("template", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("templates"))
    vectors = _weights(known, ["template", "license"], idf, len(templates)).withColumnRenamed("weight", "other")
    own = _weights(lines.select("key", _terms(F.col("line")).alias("terms")), ["key"], idf, len(templates))
    cosines = own.join(F.broadcast(vectors), "term").groupBy("key", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
    best = cosines.filter(F.col("cosine") >= least).groupBy("key").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "license")).alias("best"))
    return best.select("key", "best.license", (-F.col("best.far")).alias("cosine"))


def folders_above(path: str | Column) -> Column:
    """All folders above a path, nearest first; the top folder is the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.reverse(F.sequence(F.lit(0), F.size(parts) - 1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, keep: list[str], path: str = "path", text: str = "text") -> DataFrame:
    """Licence of every file: the columns in ``keep``, path, license, cosine, found_in and folder.

    ``found_in`` is header, file (a licence file) or folder; ``folder`` is where an inherited licence comes from.
    All are null where no licence is known.  Of several licence files in a folder the best match counts.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    cued = lambda pattern: F.filter(F.split(own, pattern), lambda part: part.rlike(CUE))
    part = lambda size, least: lambda t: F.struct(F.lit(size).alias("part"), F.lit(least).alias("least"), t.alias("line"))
    named = F.coalesce(F.col(path).rlike(FILE_NAMES), F.lit(False))
    cue_chars = F.aggregate(cued("\n"), F.lit(0), lambda n, line: n + F.length(line))
    whole = F.when(named | (cue_chars >= CUED_SHARE * F.length(own)), F.array(own)).otherwise(F.array().cast("array<string>"))
    blocks = F.filter(cued(r"\n[ \t\r]*\n"), lambda block: F.trim(block).contains("\n"))
    parts = F.concat(F.transform(whole, part(0, LEAST_WHOLE)), F.transform(blocks, part(1, LEAST_BLOCK)), F.transform(cued("\n"), part(2, LEAST_COSINE)))
    scanned = staged(files.select(*keep, F.col(path).alias("path"), F.length(own).alias("size"), F.when(own.rlike(CUE), parts).alias("parts"))
                     .withColumn("row", F.monotonically_increasing_id()), "license-parts")
    lines = scanned.select("row", "path", "size", F.inline("parts")).withColumn("length", F.length("line")).withColumn("key", F.sha2("line", 256))
    matches = match_templates(lines.select("key", "line").dropDuplicates(["key"]))
    found = lines.drop("line").join(matches, "key").filter(F.col("cosine") >= F.col("least"))
    listed = F.sum(F.when(F.col("part") == 2, F.col("length")))
    whole = (F.min("part") == 0) | (listed >= LICENSE_FILE_SHARE * F.first("size")) | F.first("path").rlike(FILE_NAMES)
    headers = staged(found.groupBy("row").agg(F.min(F.struct("part", (-F.col("cosine")).alias("far"), "license")).alias("first"),
                                              F.first("path").alias("path"), F.coalesce(whole, F.lit(False)).alias("whole"))
                     .withColumn("best", F.struct("first.far", "first.license")).drop("first"), "headers")
    folders = headers.filter("whole").select(folders_above("path")[0].alias("folder"), "best").filter("folder is not null").groupBy("folder").agg(F.min("best").alias("above"))
    wanting = scanned.select("row", "path").join(headers.select("row"), "row", "left_anti")
    inherited = (wanting.select("row", F.posexplode(folders_above("path")).alias("up", "folder")).join(folders, "folder")
                 .groupBy("row").agg(F.min(F.struct("up", "folder", "above")).alias("near")))
    return (scanned.drop("parts", "size").join(headers.select("row", "best", "whole"), "row", "left").join(inherited, "row", "left").select(
        *keep, "path", F.coalesce("best.license", "near.above.license").alias("license"),
        (-F.coalesce("best.far", "near.above.far")).alias("cosine"),
        F.when(F.col("whole"), "file").when(F.col("best").isNotNull(), "header").when(F.col("near").isNotNull(), "folder").alias("found_in"),
        F.col("near.folder").alias("folder")))
