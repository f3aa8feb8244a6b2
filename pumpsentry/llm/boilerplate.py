"""Removal of site boilerplate: lines that a large share of a host's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import packed, read_table, written

# A line is boilerplate if more than this share of its host's pages repeat it.
MAX_RATIO = 0.05

# Elements whose content is never shown, and comments.
_HIDDEN = r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
# Line breaks of the source, which show as a space except in preformatted text; that is matched whole and kept.
_WRAP = r"(?is)(<pre[\s>].*?(?:</pre\s*>|\z))|\s*[\r\n]\s*"
# Tags that end a line of text.  All others, known or not, stand within a line.
_BREAK = (r"(?i)</?(?:address|article|aside|blockquote|body|br|button|caption|center|dd|details|dialog|dir|div|dl|dt|fieldset|"
          r"figcaption|figure|footer|form|h[1-6]|head|header|hgroup|hr|html|iframe|legend|li|main|menu|nav|ol|optgroup|option|p|pre|"
          r"search|section|select|summary|table|tbody|td|textarea|tfoot|th|thead|title|tr|ul)(?=[\s/>])[^<>]*>")
_TAG = r"<[^<>]*>"


def visible_lines(html: Column) -> Column:
    """The text of a page, with a line for each piece between block-level tags or ``br``."""
    text = F.regexp_replace(html, _HIDDEN, "")
    text = F.when(text.contains("\n") | text.contains("\r"), F.regexp_replace(text, _WRAP, "$1 ")).otherwise(text)
    text = F.regexp_replace(F.regexp_replace(text, _BREAK, "\n"), _TAG, "")
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \n\t\r"))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def drop_site_boilerplate(df: DataFrame, site: Column, text: Column, max_ratio: float = MAX_RATIO) -> DataFrame:
    """Remove the lines that more than ``max_ratio`` of a site's pages contain.

    Returns ``record`` (struct of the columns of ``df``), ``text`` without those lines and ``n_dropped``, the number of
    lines removed.  Lines are compared without white space at their ends; how often a page repeats a line makes no
    difference, and all its repeats go.  A line that only one page holds is repeated by none and stays.  A null text stays null.  Pages with a null site are one site.

    A page only counts lines by a 64-bit hash, and counts are added up before the shuffle.  A site has few boilerplate
    lines, at most its lines per page divided by ``max_ratio``, so they fit in one array beside each page.
    """
    lines = F.split("text", "\n")
    rows = df.select(packed(df), F.coalesce(site, F.lit("")).alias("site"), text.alias("text"))
    pages = rows.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    hashes = F.array_distinct(F.transform(lines, lambda x: F.xxhash64(F.trim(x))))
    counts = (rows.select("site", F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    common = (written(counts, "line-counts").join(written(pages, "site-pages"), "site").where(F.col("n") > F.col("pages") * max_ratio)
              .groupBy("site").agg(F.collect_list("line").alias("common")))
    out = rows.join(written(common, "boilerplate"), "site", "left")
    kept = F.filter(lines, lambda x: ~F.array_contains("common", F.xxhash64(F.trim(x))))
    return (out.withColumn("kept", F.when(F.col("common").isNull(), lines).otherwise(kept))
            .select("record", F.array_join("kept", "\n").alias("text"),
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_dropped")))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page without the lines that its host repeats."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", visible_lines(F.col("html")).alias("lines"))
    # Both passes over the lines read them from this table, so that the markup is taken apart once.
    out = drop_site_boilerplate(written(pages, "visible-lines"), host(F.col("url")), F.col("lines"))
    return out.select("record.page_id", "record.url", "text", "n_dropped")
