"""End-to-end jobs: static table, merged panel, feature table, exports and model runs.

These compose the sources and operators into the tables a modelling team
uses: one static row per commune, the merged daily panel, the model-ready
feature table, and train/score/diagnose runs with saved artefacts.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.calendar import MONTHS, WEEKDAYS, calendar_dummies
from panelkit.operators import diagnostics as diag
from panelkit.operators import profile
from panelkit.operators.encoding import target_encode_crossfit as crossfit_encode
from panelkit.operators.impute import fit_medians, knn_impute, median_impute
from panelkit.operators.models import fit_boosted_trees as fit_boosting
from panelkit.operators.models import split_counts
from panelkit.operators.relations import pair_sums
from panelkit.operators.sampling import group_kfold, group_split
from panelkit.operators.timeseries import smooth_and_lag
from panelkit.operators.transforms import apply_yeo_johnson, fit_yeo_johnson
from panelkit.plans import inputs
from panelkit.plans.features import LAND_FILL_COLUMNS, LAND_SENTINEL
from panelkit.plans.modeling import FOLD_SEED, N_FOLDS, SPLIT_SEED, TRAIN_FRACTION, in_parallel
from panelkit.plans.static import ADDITIVE_INDICATORS, energy_pivot, inherit_from_parent, land_profile, transport_table
from panelkit.session import RunFolder
from panelkit.sources.indicators import parse_exports
from panelkit.sources.tables import POLLUTANTS, ROAD_CLASSES, WEATHER_VARIABLES, read_table

KEYS = ["ninsee", "date"]
LAND_ADDITIVE = ["commune_area", "n_units", "built_area_m2"]
HISTORY_COLUMNS = [f"smoothed_{p}{s}" for p in POLLUTANTS for s in ("", "_l2", "_l3")]


# --- static table ---------------------------------------------------------------


def _indicator_wide(spark: SparkSession, data_dir: str, repair: bool) -> DataFrame:
    rows = parse_exports(read_table(spark, data_dir, "indicator_lines"), read_table(spark, data_dir, "column_crosswalk"))
    if repair:
        rows = inherit_from_parent(rows, read_table(spark, data_dir, "district_parents")).drop("inherited")
    # Read twice (variable list, pivot): materialised once, without holding a cache.
    rows = rows.filter(F.col("ninsee").isNotNull() & (F.col("ninsee") != "")).checkpoint()
    # The variable list is one small row per indicator column.
    names = sorted(r[0] for r in rows.select("variable").distinct().collect())
    return rows.groupBy("ninsee").pivot("variable", names).agg(F.avg("value"))


def static_profiles(spark: SparkSession, data_dir: str, repair_indicators: bool = True) -> DataFrame:
    """Land, energy, transport and indicator profiles fully joined on the commune code."""
    land = land_profile(read_table(spark, data_dir, "land_parcels")).withColumnRenamed("insee", "ninsee")
    energy = energy_pivot(read_table(spark, data_dir, "energy_sectors")).withColumnRenamed("code_commune", "ninsee")
    transport = transport_table(read_table(spark, data_dir, "road_lengths"), read_table(spark, data_dir, "airport_distances"))
    ind = _indicator_wide(spark, data_dir, repair_indicators)
    return land.join(energy, "ninsee", "full").join(transport, "ninsee", "full").join(ind, "ninsee", "full")


def build_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One static row per commune: land, energy, transport and indicator profiles; written and read back."""
    run = RunFolder(spark, "build_static_table")
    table = static_profiles(spark, data_dir)
    cols = table.columns
    table.write.parquet(run.table("static_table"))
    return spark.read.parquet(run.table("static_table")).select(*cols)


def repair_children(static: DataFrame, parents: DataFrame, additive: list[str]) -> DataFrame:
    """Wide form of parent inheritance: a child's null cells take the parent's values,
    additive columns, which become doubles, divided by the parent's number of children.
    Children absent from ``static`` get a row."""
    links = parents.select(F.col("child_insee").alias("ninsee"), F.col("parent_insee").alias("_parent")).distinct()
    kids = links.groupBy("_parent").agg(F.count(F.lit(1)).alias("_kids"))
    value_cols = [c for c in static.columns if c != "ninsee"]
    par = static.select(F.col("ninsee").alias("_parent"), *[F.col(c).alias(f"_p_{c}") for c in value_cols])
    children = links.join(par, "_parent").join(kids, "_parent")
    merged = static.join(children, "ninsee", "full")
    out = []
    for c in value_cols:
        shared = c in additive and isinstance(static.schema[c].dataType, T.NumericType)
        own, inherited = F.col(c), F.col(f"_p_{c}")
        out.append((F.coalesce(own.cast("double"), inherited.cast("double") / F.col("_kids")) if shared else F.coalesce(own, inherited)).alias(c))
    return merged.select("ninsee", *out)


def _additive_static(static: DataFrame) -> list[str]:
    return [
        c for c in static.columns
        if c in ADDITIVE_INDICATORS or c in LAND_ADDITIVE or c in ROAD_CLASSES or c.startswith(("nb_sites_", "conso_"))
    ]


def _with_land_flag(df: DataFrame) -> DataFrame:
    flag = F.col("share_built").isNull().cast("int")
    cols = [
        F.when(flag == 1, F.lit(LAND_SENTINEL)).otherwise(F.coalesce(F.col(c), F.lit(LAND_SENTINEL))).alias(c)
        if c in LAND_FILL_COLUMNS else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols, flag.alias("land_comp_missing"))


# --- merged panel -----------------------------------------------------------------


def merged_parts(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """The daily panel and the per-commune static block whose columns survive the sparsity rule.

    Null fractions are counted on the unrepaired merge with the panel (one
    aggregation, so each commune weighs by its number of days) and decide the
    kept columns; the repaired static table then supplies those columns, with
    the land flag and sentinel, one row per commune.
    """
    # Both are read several times below: materialise them once and cut their lineage.
    panel = inputs.panel(spark, data_dir).checkpoint()
    raw_static = static_profiles(spark, data_dir, repair_indicators=False).checkpoint()
    unrepaired = _fill_missing_land(panel.join(_with_land_flag(raw_static), "ninsee", "left"))
    static_cols = [c for c in unrepaired.columns if c not in panel.columns]
    prof = profile.null_profile(unrepaired, static_cols).collect()
    kept = [r["column_name"] for r in prof if (r["pct_missing"] or 0.0) / 100 <= max_null_fraction + 1e-12]
    repaired = repair_children(raw_static, read_table(spark, data_dir, "district_parents"), _additive_static(raw_static))
    static = _with_land_flag(repaired).select("ninsee", *[c for c in static_cols if c in kept])
    return panel, static


def merged_panel(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.2) -> DataFrame:
    """Daily panel with every static column, sparse columns dropped, then districts repaired.

    The static block has one row per commune, so adaptive execution can
    broadcast it after measuring it.
    """
    panel, static = merged_parts(spark, data_dir, max_null_fraction)
    merged = panel.join(static, "ninsee", "left")
    # Communes without any static row still carry the land flag and sentinels.
    return _fill_missing_land(merged).select(*panel.columns, *[c for c in static.columns if c != "ninsee"])


def _fill_missing_land(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == "land_comp_missing":
            cols.append(F.coalesce(F.col(c), F.lit(1)).alias(c))
        elif c in LAND_FILL_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(LAND_SENTINEL)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def build_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily panel of pollutants, weather and static sources; written and read back."""
    run = RunFolder(spark, "build_merged_panel")
    m = merged_panel(spark, data_dir)
    cols = m.columns
    m.sortWithinPartitions("ninsee", "date").write.parquet(run.table("merged_panel"))
    return spark.read.parquet(run.table("merged_panel")).select(*cols)


# --- feature table ----------------------------------------------------------------


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: transformed and imputed static block, smoothed and lagged
    daily series, calendar dummies.

    Static block: land sentinels back to null (the flag stays), a fitted
    Yeo-Johnson power and z-score per numeric column (shares and the flag are
    left as they are), then exact nearest-neighbour imputation. Daily block:
    per-commune smoothing (weight 0.3, gaps carried over) of the pollutants
    and weather with one- and two-row lags; each commune's first three rows
    are dropped.
    """
    panel, static = merged_parts(spark, data_dir)
    daily_cols = [*POLLUTANTS, *WEATHER_VARIABLES]
    static_cols = [c for c in static.columns if c != "ninsee"]
    # The static block is per commune already: keep the panel's communes, no
    # pass over the commune-day rows is needed to find them.
    static = _fill_missing_land(panel.select("ninsee").distinct().join(static, "ninsee", "left"))
    static = static.select(
        "ninsee",
        *[F.when(F.col(c) == LAND_SENTINEL, F.lit(None)).otherwise(F.col(c)).alias(c) if c in LAND_FILL_COLUMNS else F.col(c) for c in static_cols],
    )
    numeric = [c for c in static_cols if isinstance(static.schema[c].dataType, T.NumericType)]
    transform = [c for c in numeric if not c.startswith("share_") and c != "land_comp_missing"]
    static = static.select("ninsee", *[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in static_cols]).checkpoint()
    lambdas = {r["column_name"]: (r["lambda"] if r["lambda"] is not None else 1.0) for r in fit_yeo_johnson(static, transform).collect()}
    yj = apply_yeo_johnson(static, ["ninsee"], lambdas, prefix="")
    others = static.select("ninsee", *[c for c in static_cols if c not in transform])
    block = yj.join(others, "ninsee").checkpoint()
    impute_cols = [c for c in numeric]
    imputed = knn_impute(block.select("ninsee", *impute_cols), "ninsee", impute_cols, k=10).checkpoint()
    text_cols = [c for c in static_cols if c not in numeric]
    static_block = imputed.join(block.select("ninsee", *text_cols), "ninsee") if text_cols else imputed

    daily = smooth_and_lag(
        panel.select(*KEYS, *daily_cols), "ninsee", "date", daily_cols, alpha=0.3, lags=(1, 2), gaps="carry", position="_pos"
    ).filter(F.col("_pos") > 3).drop("_pos")
    feats = daily.select("*", *calendar_dummies("date")).join(static_block, "ninsee", "left")
    return feats


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready feature table, written and read back."""
    run = RunFolder(spark, "engineer_features")
    f = feature_table(spark, data_dir)
    cols = f.columns
    f.write.parquet(run.table("features"))
    return spark.read.parquet(run.table("features")).select(*cols)


# --- exports ------------------------------------------------------------------------


def export_feature_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as a headed comma-separated file without an index; read it back."""
    run = RunFolder(spark, "export_feature_table_csv")
    f = feature_table(spark, data_dir)
    schema = f.schema
    f.write.csv(run.table("features_csv"), header=True, sep=",")
    return spark.read.schema(schema).csv(run.table("features_csv"), header=True, sep=",")


def _plain_decimal(c: str) -> F.Column:
    """A number as text without an exponent."""
    text = F.col(c).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,16)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def export_decimal_comma_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the energy profile with ';' separators and ',' decimals for spreadsheet users.

    Numbers are rendered as text with the decimal point replaced; the file is
    read back as text and parsed again to check the round trip.
    """
    run = RunFolder(spark, "export_decimal_comma_csv")
    table = energy_pivot(read_table(spark, data_dir, "energy_sectors"))
    numeric = [c for c in table.columns if isinstance(table.schema[c].dataType, T.NumericType)]
    text = table.select(*[F.translate(_plain_decimal(c), ".", ",").alias(c) if c in numeric else F.col(c) for c in table.columns])
    text.write.csv(run.table("energy_profile_csv"), header=True, sep=";")
    back = spark.read.csv(run.table("energy_profile_csv"), header=True, sep=";", inferSchema=False)
    return back.select(
        *[F.translate(F.col(c), ",", ".").try_cast(table.schema[c].dataType).alias(c) if c in numeric else F.col(c) for c in table.columns]
    )


# --- model runs on the feature table --------------------------------------------------


def _design(feats: DataFrame, drop: list[str] = ()) -> list[str]:
    excluded = set(KEYS) | set(POLLUTANTS) | set(drop)
    return [c for c in feats.columns if c not in excluded and isinstance(feats.schema[c].dataType, T.NumericType)]


def _prepared(spark: SparkSession, data_dir: str):
    """Feature table split by commune; missing flags added and gaps filled with training medians."""
    # Materialise once: the split, the null profile and the medians all read it.
    feats = feature_table(spark, data_dir).checkpoint()
    split = group_split(feats, "ninsee", TRAIN_FRACTION, SPLIT_SEED)
    rows = feats.join(split, "ninsee").checkpoint()
    features = _design(rows)
    incomplete = {r["column_name"] for r in profile.null_profile(rows, features).collect() if r["n_missing"] > 0}
    gaps = [c for c in features if c in incomplete]
    rows = rows.select("*", *[F.col(c).isNull().cast("int").alias(f"{c}_was_na") for c in gaps])
    medians = fit_medians(rows.filter(F.col("split") == "train"), gaps, stored=True)
    filled = median_impute(rows, gaps, medians)
    # Columns with no training value at all stay null and are left out of the design.
    usable = [c for c in features if c not in gaps or medians.get(c) is not None] + [f"{c}_was_na" for c in gaps]
    return filled.checkpoint(), usable


def _fit_linear(train: DataFrame, features: list[str], target: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_x", handleInvalid="keep"),
        # The calendar dummies make the design singular; a vanishing ridge term keeps
        # the one-pass normal-equation solve (its limit is the minimum-norm fit).
        LinearRegression(
            featuresCol="_x", labelCol=target, predictionCol="prediction", solver="normal",
            regParam=1e-8, elasticNetParam=0.0, standardization=True,
        ),
    ])
    return pipe.fit(train.filter(F.col(target).isNotNull()))


def _score(model, test: DataFrame, target: str) -> DataFrame:
    pred = model.transform(test.filter(F.col(target).isNotNull()))
    return diag.residual_rows(pred, KEYS, target, "prediction")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split communes, fit least squares per pollutant on the feature table, score the
    test communes and save predictions, model, parameters and diagnostics.

    Returns one row per target with test n, rmse, mae, r2 and the worst commune.
    """
    run = RunFolder(spark, "train_and_evaluate")
    rows, features = _prepared(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")

    def one(target):
        model = _fit_linear(train, features, target)
        model.write().save(run.table(f"model_{target}"))
        pred = _score(model, test, target).checkpoint()
        pred.write.csv(run.table(f"predictions_{target}"), header=True)
        diag.worst_entities(pred, "ninsee").write.csv(run.table(f"worst_{target}"), header=True)
        diag.error_quantiles(pred).write.csv(run.table(f"error_quantiles_{target}"), header=True)
        m = diag.regression_metrics(pred).first()
        worst = diag.worst_entities(pred, "ninsee", 1).first()
        return (target, len(features), m["n"], m["rmse"], m["mae"], m["r2"], worst["ninsee"] if worst else None)

    out = in_parallel(one, POLLUTANTS)
    spark.createDataFrame([(json.dumps(features),)], "feature_names string").write.text(run.table("feature_names"))
    return spark.createDataFrame(out, "target string, n_features int, n_test bigint, test_rmse double, test_mae double, test_r2 double, worst_commune string")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without the pollutant-history features and compare test metrics with the full model."""
    rows, features = _prepared(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    reduced = [c for c in features if not any(c.startswith(h) for h in HISTORY_COLUMNS)]
    jobs = [(t, name, cols) for t in POLLUTANTS for name, cols in (("full", features), ("no_history", reduced))]

    def one(job):
        target, name, cols = job
        m = diag.regression_metrics(_score(_fit_linear(train, cols, target), test, target)).first()
        return (target, name, len(cols), m["n"], m["rmse"], m["mae"], m["r2"])

    out = spark.createDataFrame(in_parallel(one, jobs), "target string, feature_set string, n_features int, n_test bigint, test_rmse double, test_mae double, test_r2 double")
    full = out.filter(F.col("feature_set") == "full").select("target", F.col("test_rmse").alias("_full_rmse"))
    return out.join(full, "target").select(*out.columns, (F.col("test_rmse") - F.col("_full_rmse")).alias("rmse_change"))


def rank_coefficients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Signed least-squares coefficients per pollutant, ranked by absolute size; top k."""
    rows, features = _prepared(spark, data_dir)
    train = rows.filter(F.col("split") == "train")

    def one(target):
        lr = _fit_linear(train, features, target).stages[-1]
        return [(target, f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]

    coefs = [row for part in in_parallel(one, POLLUTANTS) for row in part]
    table = spark.createDataFrame(coefs, "target string, feature string, coefficient double")
    from pyspark.sql import Window

    w = Window.partitionBy("target").orderBy(F.abs("coefficient").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("target", "rank", "feature", "coefficient")


def save_and_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per pollutant on daily weather, save predictions, model, parameters and ordered
    feature names; reload them and score again. Returns how far the rescored
    predictions are from the saved ones (0 when the round trip is exact)."""
    from pyspark.ml import PipelineModel

    run = RunFolder(spark, "save_and_reload_run")
    panel = inputs.panel(spark, data_dir)
    split = group_split(panel, "ninsee", TRAIN_FRACTION, SPLIT_SEED)
    rows = panel.join(split, "ninsee").checkpoint()
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")

    def one(target):
        model = _fit_linear(train, WEATHER_VARIABLES, target)
        base = run.table(target)
        model.write().save(f"{base}/model")
        spark.createDataFrame([(json.dumps({"target": target, "features": WEATHER_VARIABLES, "solver": "normal"}),)], "params string").write.text(f"{base}/params")
        _score(model, test, target).write.parquet(f"{base}/predictions")
        params = json.loads(spark.read.text(f"{base}/params").first()[0])
        again = PipelineModel.load(f"{base}/model").transform(test.filter(F.col(target).isNotNull()))
        saved = spark.read.parquet(f"{base}/predictions")
        cmp = saved.join(again.select(*KEYS, F.col("prediction").alias("_re")), KEYS)
        r = cmp.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("predicted") - F.col("_re"))).alias("d"), F.sqrt(F.avg((F.col("actual") - F.col("_re")) ** 2)).alias("rmse")).first()
        return (target, len(params["features"]), r["n"], r["d"], r["rmse"])

    return spark.createDataFrame(in_parallel(one, POLLUTANTS), "target string, n_features int, n_rescored bigint, max_abs_diff double, rescored_rmse double")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather features ranked by how many splits use them in boosted models per pollutant."""
    from panelkit.plans.modeling import _holdout_design

    train, _ = _holdout_design(spark, data_dir)
    train = train.checkpoint()

    def one(target):
        model = fit_boosting(train, WEATHER_VARIABLES, target, "holdout")
        return [(target, r["feature"], r["n_splits"]) for r in split_counts(model, spark).collect()]

    rows = [row for part in in_parallel(one, POLLUTANTS) for row in part]
    table = spark.createDataFrame(rows, "target string, feature string, n_splits bigint")
    from pyspark.sql import Window

    w = Window.partitionBy("target").orderBy(F.col("n_splits").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(w)).select("target", "rank", "feature", "n_splits")


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature of the feature table against every pollutant.

    Returns per (feature, target) the pair statistics (n, r, means, line)
    with the feature's own summary; the 30-bin histograms and the densities
    of the targets are written beside it.
    """
    run = RunFolder(spark, "profile_features")
    feats = feature_table(spark, data_dir).checkpoint()
    features = _design(feats)
    summary = profile.column_summary(feats, "feature", columns=[*features, *POLLUTANTS])
    # One row per column.
    known = {r["feature"]: r for r in summary.collect()}
    ends = {c: (known[c]["min"], known[c]["max"]) for c in features if c in known and known[c]["n"]}
    profile.fixed_histogram(feats, 30, columns=ends).write.parquet(run.table("histograms"))
    profile.kernel_density(profile.stack(feats, POLLUTANTS)).write.parquet(run.table("target_densities"))
    pairs = pair_sums(feats, features, POLLUTANTS, {c: r["mean"] for c, r in known.items()})
    return pairs.join(summary.select("feature", "n_missing", "q1", "median", "q3", "sd"), "feature", "left")


def target_encode_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fitted shrunken encodings of the commune code and the 19 calendar dummies
    against NO2 on training rows: each row is encoded from the other folds only."""
    panel = inputs.panel(spark, data_dir).select(*KEYS, "no2")
    split = group_split(panel, "ninsee", TRAIN_FRACTION, SPLIT_SEED)
    train_codes = split.filter(F.col("split") == "train").select("ninsee")
    folds = group_kfold(train_codes, "ninsee", N_FOLDS, FOLD_SEED)
    rows = panel.join(folds, "ninsee").select(*KEYS, "no2", "fold", *calendar_dummies("date")).checkpoint()
    cats = ["ninsee", *WEEKDAYS, *MONTHS]
    out = crossfit_encode(rows, KEYS, "fold", cats, "no2")
    return out.select(*KEYS, "fold", "no2", *[f"{c}_te" for c in cats])
