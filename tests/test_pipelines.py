"""End-to-end jobs on the edge-case tables: keys stay unique and the stated laws hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import scale_dir
from panelkit.plans import pipelines, weather
from panelkit.plans.static import energy_pivot
from panelkit.sources.tables import read_table


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_static_and_merged_tables(spark):
    d = scale_dir("odd")
    static = pipelines.build_static_table(spark, d)
    assert _unique(static, ["ninsee"])
    merged = pipelines.build_merged_panel(spark, d)
    assert _unique(merged, ["ninsee", "date"])
    assert merged.count() == weather.daily_panel_join(spark, d).count()
    assert "land_comp_missing" in merged.columns or "share_built" not in merged.columns


def test_feature_table_drops_warmup_rows(spark):
    d = scale_dir("odd")
    feats = pipelines.engineer_features(spark, d)
    assert _unique(feats, ["ninsee", "date"])
    panel = weather.daily_panel_join(spark, d)
    per = panel.groupBy("ninsee").count().collect()
    assert feats.count() == sum(max(r["count"] - 3, 0) for r in per)
    assert feats.filter(F.col("smoothed_temperature_2m_mean_l3").isNull()).count() == 0


def test_decimal_comma_export_round_trips(spark):
    d = scale_dir("odd")
    back = pipelines.export_decimal_comma_csv(spark, d)
    direct = energy_pivot(read_table(spark, d, "energy_sectors"))
    cols = direct.columns
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
