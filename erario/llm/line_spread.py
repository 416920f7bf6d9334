"""Removes boilerplate lines, which stand on many sites.

HyperLogLog sketches count the distinct sites of every line; lines near the
threshold are counted exactly. What passes is counted again with each group of
alike documents standing for one site, so that a text copied to many sites
doesn't turn into boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.alike_texts import alike_texts
from erario.llm.tables import written
from erario.sources.tables import Tables

MIN_SITES = 5
# Lines of fewer characters, such as a single common word, repeat by chance and must stand on more sites.
SHORT_LINE, SHORT_LINE_SITES = 20, 15
# Estimates within this share of the threshold are counted exactly (a sketch errs by about 1.6 %).
_NEAR = 0.15
_LG_K = 12


def _line_hashes() -> Column:
    """A hash of each line without outer spaces; null for blank lines."""
    return F.expr("transform(split(text, '\\n'), line -> if(trim(line) = '', null, xxhash64(trim(line))))")


def _short_lines() -> Column:
    """Whether each line without outer spaces is a short one."""
    return F.expr(f"transform(split(text, '\\n'), line -> length(trim(line)) < {SHORT_LINE})")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spread_lines(sites: DataFrame, min_sites: int) -> DataFrame:
    """Each ``line`` with at least ``min_sites`` of the distinct rows of ``line`` and ``site``."""
    repeated = sites.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high")).where("low < high")
    spread = written(sites.join(repeated.select("line"), "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", _LG_K)).alias("sites")), "line-sites")
    near = spread.where(F.abs(F.col("sites") - min_sites) <= min_sites * _NEAR).select("line")
    exact = sites.join(near, "line").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return spread.where(F.col("sites") > min_sites * (1 + _NEAR)).select("line").unionByName(
        exact.where(F.col("sites") >= min_sites).select("line"))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, short_line_sites: int = SHORT_LINE_SITES) -> DataFrame:
    """The hash ``line`` of each line that stands on at least ``min_sites`` distinct ``source`` values.

    Lines of fewer than ``SHORT_LINE`` characters need ``short_line_sites``.
    A group of alike documents counts for one of the sites that show the line.
    Lines are compared without outer spaces. Blank lines, null texts and rows
    without source count for nothing.
    """
    placed = docs.where("source is not null and text is not null")
    lines = written(placed.select(
        F.xxhash64("text").alias("id"), F.xxhash64("source").alias("site"),
        F.explode(F.arrays_zip(_line_hashes().alias("line"), _short_lines().alias("short"))).alias("at"))
        .where("at.line is not null").select("id", "site", "at.line", "at.short"), "text-lines")
    wide = written(_spread_lines(written(lines.select("line", "site").distinct(), "sites-of-lines"), min_sites), "wide-lines")
    # Mixing the group into the site picks any of the group's sites, not the same one for all groups.
    mixed = F.col("site").bitwiseXOR(F.xxhash64("group"))
    return lines.join(wide, "line").join(alike_texts(placed), "id", "left").select(
        "line", "short", "site", F.coalesce("component", "id").alias("group")).groupBy(
        "line", "short", "group").agg(F.min(mixed).alias("site")).groupBy("line", "short").agg(
        F.countDistinct(mixed).alias("sites")).where(
        F.col("sites") >= F.when(F.col("short"), short_line_sites).otherwise(min_sites)).select("line")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` in the struct ``row``, the ``cleaned`` text and the number of ``removed`` lines.

    Texts without the given lines stay as they are, null texts included. A text
    of nothing else becomes empty. Equal texts are changed alike.
    """
    key = F.struct(F.xxhash64("text"), F.hash("text"), F.length("text"))
    # Keys are made before the lines become rows, once per text.
    keyed = docs.where("text is not null").select(key.alias("key"), _line_hashes().alias("lines"))
    found = keyed.select("key", F.posexplode("lines").alias("at", "line")).join(
        lines.distinct(), "line").groupBy("key").agg(F.collect_set("at").alias("gone"))
    rest = _bound(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)), "\n"))
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(found, "key", "left").select(
        "row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rest).alias("cleaned"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without boilerplate lines: the text left and the number of lines removed."""
    docs = Tables(spark, tables_dir).read("documents")
    return remove_lines(docs, boilerplate_lines(docs)).select(
        "row.doc_id", "row.source", F.col("cleaned").alias("text"), "removed")


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """All documents, with boilerplate lines removed from ``text``; the other columns stay."""
    found = remove_lines(docs, boilerplate_lines(docs))
    return found.select(*(F.col("cleaned").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
