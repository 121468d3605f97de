"""Removal of boilerplate lines that spread over many sites.

How far a line spreads is the number of distinct sites that carry it. Every
line's hash gets a HyperLogLog sketch of its sites; sketches merge on the way
to the reducers, so a line repeated a million times costs one small sketch
per task. Only lines whose estimate lies near the threshold are counted
exactly.

An article that many sites copy spreads as widely as a menu does. But a copy
consists of spread lines almost entirely, while a menu stands beside a text of the
page's own. So a line also has to occur in as many different texts that are
not copies. Lines that reach the threshold in both counts leave every document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from craftmart.session import materialize

# Sketches of 2**10 registers have a standard error of about 3.3 percent;
# estimates within NEAR of the threshold (over four errors) are recounted.
SKETCH_BITS = 10
NEAR = 0.15
# A text is a copy if spread lines make up this share of it or more.
COPIED = 0.8


def line_hash(line: Column) -> Column:
    """What makes two lines the same: their text without surrounding blanks."""
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.col("source").cast("string").alias("site"),
                        F.explode(F.split("text", "\n")).alias("line"))
    return (lines.where((F.trim("line") != "") & F.col("site").isNotNull())
            .select(line_hash(F.col("line")).alias("line_hash"), "site"))


def spread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` distinct sites or more."""
    if min_sites < 2:
        raise ValueError("min_sites must be 2 or more: every line is on one site")
    lines = _lines(docs)
    sketches = (lines.groupBy("line_hash")
                .agg(F.hll_sketch_agg(F.xxhash64("site"), SKETCH_BITS).alias("sketch"))
                .select("line_hash", F.hll_sketch_estimate("sketch").alias("sites")))
    low, high = min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1
    wide = sketches.where(F.col("sites") > high).select("line_hash")
    near = sketches.where(F.col("sites").between(low, high)).select("line_hash")
    exact = (lines.join(near, "line_hash", "left_semi")
             .groupBy("line_hash", "site").agg(F.lit(1).alias("one"))
             .groupBy("line_hash").agg(F.count("one").alias("sites"))
             .where(F.col("sites") >= min_sites).select("line_hash"))
    return wide.unionAll(exact)


def _in_many_texts(places: DataFrame, least: int) -> DataFrame:
    """Hashes of the lines in ``places`` that occur in ``least`` different texts
    or more that are not copies."""
    own = (places.where("__sited").groupBy("__text_key").agg(F.sum("__length").alias("spread"), F.first("__size").alias("size"))
           .where(F.col("spread") < COPIED * F.col("size")).select("__text_key"))
    return (places.join(own, "__text_key", "left_semi")
            .groupBy("line_hash", "__text_key").agg(F.lit(1).alias("one"))
            .groupBy("line_hash").agg(F.count("one").alias("texts"))
            .where(F.col("texts") >= least).select("line_hash"))


@F.pandas_udf(StructType().add("text", StringType()).add("removed", IntegerType()))
def _without_lines(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for body, drop in zip(text, places, strict=True):
        if body is None or drop is None or len(drop) == 0:
            rows.append((body, 0))
            continue
        gone = set(drop)
        lines = body.split("\n")
        rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return pd.DataFrame(rows, columns=["text", "removed"])


def remove_spread_lines(docs: DataFrame, min_sites: int = 10,
                        count_column: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``.

    All rows and columns stay; a document may be left with an empty text.
    ``count_column`` adds the number of lines removed. Documents without a
    site (``source`` NULL) don't count towards a line's spread but are cleaned
    too; NULL and empty texts stay as they are; blank lines always stay.
    Texts of which spread lines make up four fifths or more are copies of each
    other and don't count, on however many sites they are, so copies alone never make
    boilerplate.
    """
    names = docs.columns
    found = spread_lines(docs, min_sites)
    # Equal texts lose the same lines, so the places to cut are worked out and
    # joined back per distinct text; no unique document id is needed.
    keyed = docs.withColumn("__text_key", F.md5("text"))
    spread = (keyed.select("__text_key", F.length("text").alias("__size"), F.col("source").isNotNull().alias("__sited"),
                           F.posexplode(F.split("text", "\n")).alias("__at", "__line"))
              .where(F.trim("__line") != "")
              .select("__text_key", "__size", "__sited", "__at", F.length("__line").alias("__length"),
                      line_hash(F.col("__line")).alias("line_hash"))
              .join(found, "line_hash", "left_semi")
              .groupBy("__text_key", "__size", "__at", "__length", "line_hash").agg(F.max("__sited").alias("__sited")))
    spread = materialize(spread, "spread-lines")
    places = (spread.join(_in_many_texts(spread, min_sites), "line_hash", "left_semi")
              .groupBy("__text_key").agg(F.collect_set("__at").alias("__drop")))
    joined = keyed.join(places, "__text_key", "left")
    cleaned = joined.withColumn("__clean", _without_lines("text", "__drop"))
    out = [F.col("__clean.text").alias("text") if n == "text" else F.col(f"`{n}`") for n in names]
    if count_column:
        out.append(F.col("__clean.removed").alias(count_column))
    return cleaned.select(*out)
