"""Explicit schemas of the delivered tables and a reader that applies them.

Reading with a declared schema avoids inference passes and makes a drifted
file fail loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_VARIABLES = [
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
]

POLLUTANTS = ["no2", "o3", "pm10"]

ROAD_CLASSES = [
    "autoroute",
    "voie_rapide",
    "route_nationale",
    "route_departementale",
    "voie_communale",
    "total_general",
]

_D = T.DoubleType()
_S = T.StringType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


SCHEMAS: dict[str, T.StructType] = {
    "pollutant_daily": _fields(
        ("date", _S), ("ninsee", _S), ("no2", _D), ("o3", _D), ("pm10", _D),
        ("received_at", T.TimestampType()),
    ),
    "weather_responses": _fields(
        ("ninsee", _S), ("batch_no", T.IntegerType()), ("latitude", _D), ("longitude", _D),
        ("elevation", _D), ("start_s", T.LongType()), ("end_s", T.LongType()),
        ("step_s", T.LongType()), ("fetched_at", T.TimestampType()),
        *[(name, T.ArrayType(_D)) for name in WEATHER_VARIABLES],
    ),
    "land_parcels": _fields(
        ("insee", _S), ("nomcom", _S), ("identifier", _S), ("lcz", _S), ("st_areasha", _D),
        ("area_m2", _D), ("hre", _D), ("are", _D), ("bur", _D), ("ror", _D), ("bsr", _D),
        ("war", _D), ("ver", _D), ("vhr", _D),
    ),
    "energy_sectors": _fields(
        ("code_commune", _S), ("code_grand_secteur", _S), ("operateur", _S),
        ("annee", T.IntegerType()), ("nb_sites", T.LongType()), ("conso_totale_mwh", _D),
    ),
    "road_lengths": _fields(("ninsee", _S), *[(name, _S) for name in ROAD_CLASSES]),
    "airport_distances": _fields(("ninsee", _S), ("nearest_airport", _S), ("distance_km", _D)),
    "commune_outlines": _fields(
        ("insee", _S), ("nom", _S), ("dep", _S),
        ("rings", T.ArrayType(T.ArrayType(T.StructType([
            T.StructField("x", _D, True), T.StructField("y", _D, True)])))),
    ),
    "indicator_lines": _fields(("export_name", _S), ("line_no", T.LongType()), ("line", _S)),
    "column_crosswalk": _fields(("variable", _S), ("clean_names", _S), ("export_name", _S)),
    "district_parents": _fields(("child_insee", _S), ("parent_insee", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
