"""Rare-value replacement and shrunken target (mean) encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ordering import exact_quantiles


def replace_rare_values(df: DataFrame, col: str, min_count: int = 11, out: str | None = None) -> DataFrame:
    """Values seen in fewer than ``min_count`` rows become the median of the other non-null rows.

    Counts per value are one grouped aggregate joined back on the value; the
    median is a sort-based exact quantile of the non-rare rows.
    """
    out = out or f"{col}_replaced"
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    tagged = df.join(counts, col, "left")
    common = tagged.filter(F.col("_cnt") >= min_count).select(F.lit(col).alias("_g"), F.col(col).alias("_v"))
    med_row = exact_quantiles(common, "_g", "_v", [0.5]).first()
    median = F.lit(med_row["quantile"] if med_row else None).cast("double")
    rare = F.col("_cnt") < min_count
    return tagged.select(*df.columns, F.when(rare, median).otherwise(F.col(col)).alias(out))


def target_encoding_table(df: DataFrame, category: str, target: str) -> DataFrame:
    """Per category: n, and the shrunken mean w*mean_c + (1-w)*m with
    w = n_c*v / (n_c*v + v_c) (population variances; w = 1 when both are 0);
    plus one row with a null category holding the global mean m, for unseen codes.
    """
    rows = df.filter(F.col(target).isNotNull())
    glob = rows.agg(F.avg(target).alias("m"), F.var_pop(target).alias("v")).first()
    m, v = F.lit(glob["m"]).cast("double"), F.lit(glob["v"]).cast("double")
    per = rows.groupBy(category).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("_mc"), F.var_pop(target).alias("_vc")
    )
    num = F.col("n") * v
    den = num + F.col("_vc")
    w = F.when(den == 0, F.lit(1.0)).otherwise(num / den)
    enc = per.select(category, "n", (w * F.col("_mc") + (1 - w) * m).alias("encoding"))
    unseen = df.sparkSession.createDataFrame(
        [(None, None, glob["m"])], f"{category} string, n bigint, encoding double"
    )
    return enc.unionByName(unseen)


def target_encode_crossfit(
    df: DataFrame, keys: Sequence[str], fold_col: str, categories: Sequence[str], target: str
) -> DataFrame:
    """Cross-fitted encoding: each row is encoded from the other folds only.

    All category columns are stacked into one long table (row keys, category
    name, category value), so the work is one grouped aggregation of moments
    (count, sum, sum of squares) per (category, value, fold), one join back
    and one pivot -- not one join per category. The statistics of "all folds
    but f" are totals minus fold f. Values never seen in the other folds get
    the other folds' mean. Adds ``<category>_te`` for each category column.
    """
    y = F.col(target).cast("double")
    long = df.select(
        *keys, fold_col, y.alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(f"{c}_te").alias("_cat"), F.col(c).cast("string").alias("_val")) for c in categories])),
    )
    obs = long.filter(F.col("_y").isNotNull())
    per = obs.groupBy("_cat", "_val", fold_col).agg(
        F.count(F.lit(1)).alias("_cn"), F.sum("_y").alias("_cs"), F.sum(F.col("_y") ** 2).alias("_cq")
    )
    tot = per.groupBy("_cat", "_val").agg(F.sum("_cn").alias("_all_n"), F.sum("_cs").alias("_all_s"), F.sum("_cq").alias("_all_q"))
    rows = df.filter(y.isNotNull())
    gf = rows.groupBy(fold_col).agg(F.count(F.lit(1)).alias("_gn"), F.sum(y).alias("_gs"), F.sum(y * y).alias("_gq"))
    g = gf.agg(F.sum("_gn").alias("n"), F.sum("_gs").alias("s"), F.sum("_gq").alias("q")).first()
    tot_n, tot_s, tot_q = (F.lit(g[k] or 0).cast("double") for k in ("n", "s", "q"))
    stats = (
        long.select("_cat", "_val", fold_col).distinct()
        .join(per, ["_cat", "_val", fold_col], "left")
        .join(tot, ["_cat", "_val"], "left")
        .join(gf, fold_col, "left")
    )
    n_c = F.coalesce(F.col("_all_n"), F.lit(0)) - F.coalesce("_cn", F.lit(0))
    s_c = F.coalesce(F.col("_all_s"), F.lit(0.0)) - F.coalesce("_cs", F.lit(0.0))
    q_c = F.coalesce(F.col("_all_q"), F.lit(0.0)) - F.coalesce("_cq", F.lit(0.0))
    n = tot_n - F.coalesce("_gn", F.lit(0))
    s_ = tot_s - F.coalesce("_gs", F.lit(0.0))
    q = tot_q - F.coalesce("_gq", F.lit(0.0))
    m = s_ / n
    v = F.greatest(q / n - m * m, F.lit(0.0))
    mc = s_c / n_c
    vc = F.greatest(q_c / n_c - mc * mc, F.lit(0.0))
    num = n_c * v
    w = F.when(num + vc == 0, F.lit(1.0)).otherwise(num / (num + vc))
    enc = F.when(n_c > 0, w * mc + (1 - w) * m).otherwise(m)
    table = stats.select("_cat", "_val", fold_col, enc.alias("_enc"))
    joined = long.join(table, ["_cat", "_val", fold_col], "left")
    wide = joined.groupBy(*keys).pivot("_cat", [f"{c}_te" for c in categories]).agg(F.first("_enc"))
    return df.join(wide, list(keys), "left")
