"""Jobs over the daily pollutant feed: ingestion, quarantine, upserts and simple profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import calendar_dummies as calendar_columns
from panelkit.operators import profile
from panelkit.operators.encoding import replace_rare_values as replace_rare
from panelkit.operators.encoding import target_encoding_table
from panelkit.operators.ordering import exact_quantiles
from panelkit.operators.sampling import sample_n
from panelkit.plans import inputs
from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, with_ctes
from panelkit.session import RunFolder
from panelkit.sources.pollutants import READING_COLUMNS, accepted_rows, clean_readings, current_readings, merge_readings, quarantine_rows
from panelkit.sources.tables import POLLUTANTS, read_table

CLEAN_COLUMNS = ["ninsee", "date", "no2", "o3", "pm10", "received_at", "n_versions"]


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by month.

    Rows are sorted within each task by month first, so a task writes its
    months one after another instead of holding a file open per month.
    """
    (
        clean.withColumn("month", F.date_format("date", "yyyy-MM"))
        .sortWithinPartitions("month", "ninsee", "date")
        .write.partitionBy("month")
        .parquet(path)
    )


def ingest_pollutant_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into the clean table: one current reading per commune and day.

    Rejected rows go to a quarantine table first; the clean table is written
    partitioned by month and read back, which also cuts the lineage.
    """
    raw = read_table(spark, data_dir, "pollutant_daily")
    run = RunFolder(spark, "ingest_pollutant_readings")
    quarantine_rows(raw).write.parquet(run.table("quarantine"))
    write_clean_table(clean_readings(raw), run.table("clean_readings"))
    return spark.read.parquet(run.table("clean_readings")).select(*CLEAN_COLUMNS)


def quarantine_pollutant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot enter the clean table, with the first reason that applies."""
    return quarantine_rows(read_table(spark, data_dir, "pollutant_daily"))


def upsert_pollutant_corrections(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Build the clean table from rows received before a cut-off, then merge the later rows.

    The cut-off defaults to the median ``received_at`` (an exact order
    statistic). The merge is applied twice to show that rerunning a batch
    changes nothing; each stored version is a new folder of the run.
    """
    raw = read_table(spark, data_dir, "pollutant_daily")
    if cutoff is None:
        ts = raw.select(F.lit("received_at").alias("_g"), F.unix_micros("received_at").cast("double").alias("_v"))
        q = exact_quantiles(ts, "_g", "_v", [0.5]).first()
        cutoff = F.timestamp_micros(F.lit(int(q["quantile"]))) if q else F.current_timestamp()
    elif not hasattr(cutoff, "alias"):
        cutoff = F.lit(cutoff).cast("timestamp")
    run = RunFolder(spark, "upsert_pollutant_corrections")
    base = current_readings(accepted_rows(raw.filter((F.col("received_at") < cutoff) | F.col("received_at").isNull())))
    base.write.parquet(run.table("clean_v0"))
    batch = accepted_rows(raw.filter(F.col("received_at") >= cutoff))
    stored = spark.read.parquet(run.table("clean_v0"))
    for version in (1, 2):
        merge_readings(stored, batch).write.parquet(run.table(f"clean_v{version}"))
        stored = spark.read.parquet(run.table(f"clean_v{version}"))
    return stored.select(*READING_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each NO2 value in the clean readings (nulls not counted)."""
    return profile.value_counts(inputs.readings(spark, data_dir), "no2")


def calendar_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and month 0/1 columns for every distinct day in the clean readings."""
    days = inputs.readings(spark, data_dir).select("date").distinct()
    return days.select("date", *calendar_columns("date"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) clean readings chosen by a seeded hash of (ninsee, date)."""
    r = inputs.readings(spark, data_dir).select("ninsee", "date", *POLLUTANTS)
    return sample_n(r, ["ninsee", "date"], n, seed)


def replace_rare_values(spark: SparkSession, data_dir: str, min_count: int = 11) -> DataFrame:
    """NO2 values seen fewer than ``min_count`` times become the median of the others."""
    r = inputs.readings(spark, data_dir).select("ninsee", "date", "no2")
    return replace_rare(r, "no2", min_count, "no2_replaced")


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken mean encoding of the commune code against NO2, plus a row for unseen codes."""
    r = inputs.readings(spark, data_dir).select("ninsee", "no2")
    return target_encoding_table(r, "ninsee", "no2")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the raw pollutant table (NaN counts), worst first."""
    raw = read_table(spark, data_dir, "pollutant_daily")
    return profile.rank_worst_first(profile.null_profile(raw)).select(
        "column_name", "n_missing", "pct_missing", F.col("rank").cast("int")
    )


def approx_pollutant_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each pollutant; rank error at most n/accuracy."""
    long = profile.stack(inputs.readings(spark, data_dir), POLLUTANTS).filter(F.col("value").isNotNull())
    probs = [0.25, 0.5, 0.75]
    q = long.groupBy("variable").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    return q.select(
        "variable",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("q").alias("value"))),
    )


def compare_distributions_imputation(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histograms of each pollutant before (non-null values) and after median imputation.

    Both stages share the bin edges: 30 equal bins from the min to the max of
    the imputed values, the last bin closed; empty bins are listed.
    """
    r = inputs.readings(spark, data_dir)
    long = profile.stack(r, POLLUTANTS)
    med = exact_quantiles(long, "variable", "value", [0.5]).select("variable", F.col("quantile").alias("_med"))
    filled = long.join(med, "variable", "left").select(
        "variable", F.coalesce("value", "_med").alias("value")
    )
    stages = long.filter(F.col("value").isNotNull()).select(F.lit("before").alias("stage"), "variable", "value").unionByName(
        filled.select(F.lit("after").alias("stage"), "variable", "value")
    )
    after = filled.filter(F.col("value").isNotNull())
    rng = after.groupBy("variable").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    v = F.col("value")
    idx = F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1), F.floor((v - F.col("_min")) / width).cast("int") + 1))
    )
    counts = stages.filter(v.isNotNull()).join(rng, "variable").groupBy("variable", "stage", idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select(
        "variable",
        F.explode(F.array(F.lit("before"), F.lit("after"))).alias("stage"),
    ).select("variable", "stage", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["variable", "stage", "bin"], "left").select(
        "variable", "stage", F.col("bin").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


INGEST_POLLUTANT_READINGS_SQL = with_ctes(
    CLEAN_READINGS_CTE, body="SELECT ninsee, date, no2, o3, pm10, received_at, n_versions FROM clean"
)

QUARANTINE_POLLUTANT_ROWS_SQL = r"""
SELECT date, ninsee,
    CASE WHEN code = '' THEN 'empty_code'
         WHEN code IN ('0', '75', '77', '78', '91', '92', '93', '94', '95') THEN 'rollup_code'
         ELSE 'bad_date' END AS reason,
    received_at
FROM (
    SELECT date, ninsee, received_at, regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS code,
        CASE WHEN regexp_matches(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN
            TRY_CAST(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' ||
                     lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') || '-' ||
                     lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') AS DATE)
        END AS d
    FROM pollutant_daily
)
WHERE code = '' OR code IN ('0', '75', '77', '78', '91', '92', '93', '94', '95') OR d IS NULL
"""

UPSERT_POLLUTANT_CORRECTIONS_SQL = with_ctes(
    CLEAN_READINGS_CTE, body="SELECT ninsee, date, no2, o3, pm10, received_at FROM clean"
)

VALUE_COUNTS_SQL = with_ctes(
    CLEAN_READINGS_CTE, body="SELECT no2, count(*) AS n FROM clean WHERE no2 IS NOT NULL GROUP BY no2"
)

CALENDAR_DUMMIES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    body="SELECT date, "
    + ", ".join(
        f"CAST(isodow(date) = {i + 1} AS INTEGER) AS {d}"
        for i, d in enumerate(["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"])
    )
    + ", "
    + ", ".join(
        f"CAST(month(date) = {i + 1} AS INTEGER) AS {m}"
        for i, m in enumerate(
            ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
        )
    )
    + " FROM (SELECT DISTINCT date FROM clean)",
)

REPLACE_RARE_VALUES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """cnt AS (SELECT no2, count(*) AS c FROM clean WHERE no2 IS NOT NULL GROUP BY no2)""",
    """med AS (SELECT quantile_cont(c2.no2, 0.5) AS m FROM clean c2 JOIN cnt USING (no2) WHERE cnt.c >= 11)""",
    body="""SELECT clean.ninsee, clean.date, clean.no2,
        CASE WHEN cnt.c < 11 THEN (SELECT m FROM med) ELSE clean.no2 END AS no2_replaced
    FROM clean LEFT JOIN cnt USING (no2)""",
)

TARGET_ENCODE_APPLY_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """g AS (SELECT avg(no2) AS m, var_pop(no2) AS v FROM clean WHERE no2 IS NOT NULL)""",
    """per AS (SELECT ninsee, count(*) AS n, avg(no2) AS mc, var_pop(no2) AS vc FROM clean WHERE no2 IS NOT NULL GROUP BY ninsee)""",
    body="""SELECT ninsee, n,
        CASE WHEN n * v + vc = 0 THEN mc ELSE (n * v / (n * v + vc)) * mc + (1 - n * v / (n * v + vc)) * m END AS encoding
    FROM per, g
    UNION ALL SELECT NULL, NULL, m FROM g""",
)

COLUMN_NULL_PROFILE_SQL = """
WITH counts AS (
    SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS n_missing, count(*) AS n FROM pollutant_daily
    UNION ALL SELECT 'ninsee', count(*) FILTER (WHERE ninsee IS NULL), count(*) FROM pollutant_daily
    UNION ALL SELECT 'no2', count(*) FILTER (WHERE no2 IS NULL OR isnan(no2)), count(*) FROM pollutant_daily
    UNION ALL SELECT 'o3', count(*) FILTER (WHERE o3 IS NULL OR isnan(o3)), count(*) FROM pollutant_daily
    UNION ALL SELECT 'pm10', count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)), count(*) FROM pollutant_daily
    UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL), count(*) FROM pollutant_daily
)
SELECT column_name, n_missing, 100.0 * n_missing / n AS pct_missing,
    CAST(row_number() OVER (ORDER BY 100.0 * n_missing / n DESC, column_name) AS INTEGER) AS rank
FROM counts
"""

COMPARE_DISTRIBUTIONS_IMPUTATION_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """long AS (
        SELECT 'no2' AS variable, no2 AS value FROM clean UNION ALL SELECT 'o3', o3 FROM clean
        UNION ALL SELECT 'pm10', pm10 FROM clean)""",
    """med AS (SELECT variable, quantile_cont(value, 0.5) AS m FROM long WHERE value IS NOT NULL GROUP BY variable)""",
    """stages AS (
        SELECT 'before' AS stage, variable, value FROM long WHERE value IS NOT NULL
        UNION ALL SELECT 'after', l.variable, coalesce(l.value, med.m) FROM long l JOIN med USING (variable))""",
    """rng AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM stages WHERE stage = 'after' GROUP BY variable)""",
    """binned AS (
        SELECT s.variable, s.stage,
            CASE WHEN r.hi = r.lo THEN 1
                 ELSE least(30, greatest(1, CAST(floor((s.value - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER) + 1)) END AS bin
        FROM stages s JOIN rng r USING (variable))""",
    body="""SELECT r.variable, st.stage, CAST(b.bin AS INTEGER) AS bin, count(x.bin) AS count
    FROM rng r CROSS JOIN (VALUES ('before'), ('after')) st(stage) CROSS JOIN range(1, 31) b(bin)
    LEFT JOIN binned x ON x.variable = r.variable AND x.stage = st.stage AND x.bin = b.bin
    GROUP BY r.variable, st.stage, b.bin""",
)
