"""Physical-plan properties: pruned scans, pushed filters, no Python in relational
operators and no single-partition exchange of fact-sized data."""

from __future__ import annotations

from conftest import scale_dir
from panelkit.plans import inputs
from panelkit.plans.static import land_profile, transport_table
from panelkit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_prunes_and_stays_in_the_jvm(spark):
    plan = _plan(inputs.panel(spark, scale_dir("sf0.01")))
    assert "latitude" not in plan.split("ReadSchema")[-1]
    assert "PushedFilters: [IsNotNull(start_s)" in plan or "IsNotNull(start_s)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_land_profile_combines_before_shuffling(spark):
    df = land_profile(read_table(spark, scale_dir("sf0.01"), "land_parcels"))
    plan = _plan(df)
    assert "partial_sum" in plan and "partial_max" in plan
    assert "nomcom" not in plan and "lcz" not in plan
    assert "SinglePartition" not in plan


def test_transport_reads_only_what_it_needs(spark):
    d = scale_dir("sf0.01")
    plan = _plan(transport_table(read_table(spark, d, "road_lengths"), read_table(spark, d, "airport_distances")).select("ninsee", "autoroute"))
    assert "total_general" not in plan and "nearest_airport" not in plan
