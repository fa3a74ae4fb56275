"""Streaming jobs, stopped and restarted between arrival waves, equal the batch results."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck_for, scale_dir
from panelkit.plans import readings, weather
from panelkit.streaming import jobs

CASES = {
    "latest": (jobs.stream_pollutant_latest, readings.UPSERT_POLLUTANT_CORRECTIONS_SQL),
    "weather": (jobs.stream_weather_responses, weather.EXPLODE_WEATHER_RESPONSES_SQL),
    "department_means": (jobs.stream_department_daily_means, jobs.DEPARTMENT_DAILY_MEANS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, name):
    job, sql = CASES[name]
    data_dir = scale_dir("odd")
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)
