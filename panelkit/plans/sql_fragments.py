"""Reference SQL (DuckDB dialect) for the shared derived inputs.

Each job's module composes these common table expressions into a full
query that states, independently of the Spark code, what the job returns.
The tests run them in DuckDB over the same Parquet tables and compare.
"""

CLEAN_READINGS_CTE = r"""
tagged AS (
    SELECT
        regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS code,
        CASE WHEN regexp_matches(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN
            TRY_CAST(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' ||
                     lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') || '-' ||
                     lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') AS DATE)
        END AS d,
        CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
        CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
        CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
        received_at
    FROM pollutant_daily
),
accepted AS (
    SELECT * FROM tagged
    WHERE code <> '' AND code NOT IN ('0', '75', '77', '78', '91', '92', '93', '94', '95') AND d IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY code, d
        ORDER BY received_at DESC, no2 DESC NULLS LAST, o3 DESC NULLS LAST, pm10 DESC NULLS LAST) AS rn
    FROM accepted
),
versions AS (
    SELECT code, d, count(*) AS n_versions
    FROM (SELECT DISTINCT code, d, received_at, no2, o3, pm10 FROM accepted)
    GROUP BY code, d
),
clean AS (
    SELECT r.code AS ninsee, r.d AS date, r.no2, r.o3, r.pm10, r.received_at, v.n_versions
    FROM ranked r JOIN versions v ON r.code = v.code AND r.d = v.d
    WHERE r.rn = 1
)"""

WEATHER_VARS = [
    "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "daylight_duration",
    "sunshine_duration", "precipitation_sum", "rain_sum", "snowfall_sum", "wind_speed_10m_max",
    "wind_gusts_10m_max", "wind_direction_10m_dominant",
]

DAILY_WEATHER_CTE = (
    r"""
wx_dl AS (SELECT DISTINCT * FROM weather_responses),
wx_exploded AS (
    SELECT ninsee, fetched_at, start_s, end_s, step_s, i,
    """
    + ",\n    ".join(f"{v}[i + 1] AS {v}" for v in WEATHER_VARS)
    + r"""
    FROM wx_dl, range(0, CAST((SELECT max(len(temperature_2m_mean)) FROM weather_responses) AS BIGINT)) AS t(i)
    WHERE i < len(temperature_2m_mean) AND start_s + i * step_s < end_s
),
wx_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ninsee, date ORDER BY fetched_at DESC) AS rn
    FROM (SELECT *, DATE '1970-01-01' + CAST(floor((start_s + i * step_s) / 86400) AS INTEGER) AS date
          FROM wx_exploded)
),
weather AS (
    SELECT ninsee, date, fetched_at, """
    + ", ".join(WEATHER_VARS)
    + r"""
    FROM wx_ranked WHERE rn = 1
)"""
)

PANEL_CTE = (
    r"""
panel AS (
    SELECT c.ninsee, c.date, c.no2, c.o3, c.pm10, """
    + ", ".join(f"w.{v}" for v in WEATHER_VARS)
    + r"""
    FROM clean c JOIN weather w ON c.ninsee = w.ninsee AND c.date = w.date
    WHERE """
    + " AND ".join(f"w.{v} IS NOT NULL" for v in WEATHER_VARS)
    + r"""
)"""
)

SMOOTHED_CTE = r"""
numbered AS (
    SELECT ninsee, date, no2, o3, pm10, row_number() OVER (PARTITION BY ninsee ORDER BY date) AS t
    FROM clean
),
gaps AS (
    SELECT ninsee, bool_or(no2 IS NULL) AS bad_no2, bool_or(o3 IS NULL) AS bad_o3, bool_or(pm10 IS NULL) AS bad_pm10
    FROM clean GROUP BY ninsee
),
rec(ninsee, t, date, no2, o3, pm10, s_no2, s_o3, s_pm10) AS (
    SELECT ninsee, t, date, no2, o3, pm10, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM numbered WHERE t = 1
    UNION ALL
    SELECT n.ninsee, n.t, n.date, n.no2, n.o3, n.pm10,
        CASE WHEN r.t = 1 THEN r.no2 ELSE 0.3 * r.no2 + (1 - 0.3) * r.s_no2 END,
        CASE WHEN r.t = 1 THEN r.o3 ELSE 0.3 * r.o3 + (1 - 0.3) * r.s_o3 END,
        CASE WHEN r.t = 1 THEN r.pm10 ELSE 0.3 * r.pm10 + (1 - 0.3) * r.s_pm10 END
    FROM rec r JOIN numbered n ON n.ninsee = r.ninsee AND n.t = r.t + 1
),
smoothed AS (
    SELECT r.ninsee, r.date, r.t, r.no2, r.o3, r.pm10,
        CASE WHEN g.bad_no2 THEN NULL ELSE r.s_no2 END AS smoothed_no2,
        CASE WHEN g.bad_o3 THEN NULL ELSE r.s_o3 END AS smoothed_o3,
        CASE WHEN g.bad_pm10 THEN NULL ELSE r.s_pm10 END AS smoothed_pm10
    FROM rec r JOIN gaps g ON r.ninsee = g.ninsee
)"""

HISTORY_CTE = r"""
numbered AS (
    SELECT ninsee, date, no2, o3, pm10, row_number() OVER (PARTITION BY ninsee ORDER BY date) AS t
    FROM clean
),
smoothed(ninsee, t, date, no2, o3, pm10, smoothed_no2, smoothed_o3, smoothed_pm10) AS (
    SELECT ninsee, t, date, no2, o3, pm10, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM numbered WHERE t = 1
    UNION ALL
    SELECT n.ninsee, n.t, n.date, n.no2, n.o3, n.pm10,
        coalesce(0.3 * r.no2 + (1 - 0.3) * r.smoothed_no2, r.smoothed_no2, r.no2),
        coalesce(0.3 * r.o3 + (1 - 0.3) * r.smoothed_o3, r.smoothed_o3, r.o3),
        coalesce(0.3 * r.pm10 + (1 - 0.3) * r.smoothed_pm10, r.smoothed_pm10, r.pm10)
    FROM smoothed r JOIN numbered n ON n.ninsee = r.ninsee AND n.t = r.t + 1
),
lagged AS (
    SELECT *,
        lag(smoothed_no2, 1) OVER w AS smoothed_no2_l2, lag(smoothed_no2, 2) OVER w AS smoothed_no2_l3,
        lag(smoothed_o3, 1) OVER w AS smoothed_o3_l2, lag(smoothed_o3, 2) OVER w AS smoothed_o3_l3,
        lag(smoothed_pm10, 1) OVER w AS smoothed_pm10_l2, lag(smoothed_pm10, 2) OVER w AS smoothed_pm10_l3
    FROM smoothed WINDOW w AS (PARTITION BY ninsee ORDER BY t)
),
features AS (SELECT * FROM lagged WHERE t > 3),
forecast AS (
    SELECT ninsee, date, no2 AS actual, smoothed_no2 AS predicted, no2 - smoothed_no2 AS residual,
        abs(no2 - smoothed_no2) AS abs_error
    FROM features WHERE no2 IS NOT NULL AND smoothed_no2 IS NOT NULL
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Assemble ``WITH RECURSIVE cte, ... body``."""
    return "WITH RECURSIVE " + ",\n".join(c.strip() for c in ctes) + "\n" + body
