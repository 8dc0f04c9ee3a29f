"""Combinations of column values that many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.sources.tables import store_table


def common_combinations(cases: DataFrame, columns: list[str], flag: str, least: int, work_path: str) -> DataFrame:
    """Every combination of values of one or more ``columns`` that at least ``least`` rows share.

    Columns that a combination leaves open are null, so ``cases`` must have no
    nulls in them.  ``cases`` counts the rows and ``flagged`` those with the
    boolean column ``flag``.

    A combination is at most as common as its rarest value.  So rare values,
    such as seeds used once, are left out before rows are dealt to all
    combinations of their other values, which are combined in each task before
    they are shuffled.  Rows with equal values are counted first and stored at ``work_path``.
    """
    rows = store_table(cases.groupBy(*columns).agg(F.count(F.lit(1)).alias("cases"), F.count_if(flag).alias("flagged")), work_path)
    cells = F.explode(F.array(*[F.struct(F.lit(1 << k).alias("bit"), F.col(c).cast("string").alias("value")) for k, c in enumerate(columns)]))
    values = rows.select(*columns, "cases", cells.alias("cell")).select(*columns, "cases", "cell.*")
    common = values.groupBy("bit", "value").agg(F.sum("cases").alias("total")).where(F.col("total") >= least).select("bit", "value")
    usable = values.join(common, ["bit", "value"]).groupBy(*columns).agg(F.sum("bit").cast("int").alias("usable"))

    chosen = F.filter(F.sequence(F.lit(1), F.col("usable")), lambda s: s.bitwiseAND(F.col("usable")) == s)
    dealt = rows.join(usable, columns).select(*columns, "cases", "flagged", F.explode(chosen).alias("chosen"))
    kept = [F.when(F.col("chosen").bitwiseAND(F.lit(1 << k)) != 0, F.col(c)).alias(c) for k, c in enumerate(columns)]
    counted = dealt.select(*kept, "cases", "flagged").groupBy(*columns).agg(F.sum("cases").alias("cases"), F.sum("flagged").alias("flagged"))
    return counted.where(F.col("cases") >= least)


def above_average(combinations: DataFrame, total: int, flagged: int, times: int) -> DataFrame:
    """Combinations flagged at least ``times`` as often as all ``total`` rows, of which ``flagged`` are; none if no row is."""
    exact = [F.lit(n).cast("decimal(19,0)") for n in (total, flagged * times)]
    often = F.col("flagged") * exact[0] >= F.col("cases") * exact[1]
    return combinations.where(often & F.lit(flagged > 0))
