"""Drop boilerplate lines: lines that stand on too large a share of one site's pages.

For every site, the pages that hold a line are divided by all pages of the
site.  Pages with the same lines count as one page, so a text does not become
boilerplate by being copied, and a page of nothing but boilerplate keeps its
text.  Lines are counted as 64-bit fingerprints, once for each page, and
combined before the shuffle.  Only lines above the ratio survive the count,
and a site has few of them: at most the mean number of lines of its pages
divided by the ratio.  They come back to the pages as one list for each site;
the lists are broadcast while they are small, else the pages of a site are
spread over ``SPREAD`` keys before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import stored

# A line goes when more than this share of a site's pages holds it ...
RATIO = 0.05
# ... and at least so many pages do; on tiny sites every line has a large share.
PAGES = 5
BROADCAST_LINES = 1_000_000
SPREAD = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Fingerprint of a line without the white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\f"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_by_site(pages: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = PAGES) -> DataFrame:
    """``(site, lines)``: the fingerprints of each site's boilerplate lines. A null site is a site of its own."""
    named = pages.select(F.col(site).alias("site"), "text")
    different = named.select("site", F.array_compact(F.transform(_lines(F.coalesce("text", F.lit(""))), _key)).alias("keys")).distinct()
    # A page's own marker (a null line) counts the pages in the same pass as the lines.
    keys = F.array_distinct(F.concat("keys", F.array(F.lit(None).cast("long"))))
    counts = different.select("site", F.explode(keys).alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
    counts = stored(counts.where((F.col("pages") >= least_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.where("line is null").select(F.col("site").alias("host"), F.col("pages").alias("total"))
    return (
        counts.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("host")))
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = PAGES) -> DataFrame:
    """The pages with boilerplate lines removed from ``text``, and ``n_lines`` and ``n_dropped_lines`` added.

    Lines end at ``\\n`` and compare without the white space around them;
    blank lines stay.  A page that would lose all its words stays as it is.
    Null texts stay null and have no lines.  Copies of a page count once, but
    each has its row.  Existing columns with the added names are
    replaced; all others are kept.
    """
    listed = stored(boilerplate_by_site(pages, site, ratio, least_pages), "boilerplate")
    size = listed.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    columns = [c for c in pages.columns if c not in ("n_lines", "n_dropped_lines")]
    # Whole rows travel as one column, so that no name of theirs can clash.
    rows = pages.select(F.struct(*columns).alias("page"))
    host = F.col(f"page.{site}")
    if size <= BROADCAST_LINES:
        joined = rows.join(F.broadcast(listed), host.eqNullSafe(F.col("site")), "left")
    else:
        spread = listed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        part = F.pmod(F.xxhash64("page.text"), F.lit(SPREAD)).cast("int")
        joined = rows.withColumn("slot", part).join(spread, host.eqNullSafe(F.col("site")) & (F.col("slot") == F.col("part")), "left")
    lines = _lines(F.col("page.text"))
    rest = F.when(F.col("lines").isNotNull(), F.filter(lines, lambda line: ~F.coalesce(F.array_contains("lines", _key(line)), F.lit(False))))
    some = F.exists("rest", lambda line: _key(line).isNotNull())
    out = joined.select("page", rest.alias("rest")).select("page", F.when(some, F.col("rest")).otherwise(lines).alias("kept"))
    return out.select(
        *[(F.array_join("kept", "\n") if c == "text" else F.col(f"page.`{c}`")).alias(c) for c in columns],
        F.coalesce(F.size(_lines(F.col("page.text"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(_lines(F.col("page.text"))) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped_lines"),
    )
