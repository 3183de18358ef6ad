"""DuckDB statements that state independently what some jobs return, used to test them.

Each statement reads the stored tables registered as views under their names
(``crime_messages``, ``incident_csv``, ``location_docs``, ...). The accepted
topic messages are decoded in SQL with the same rules the Spark decoder
applies, so the comparisons check decoding as well.
"""

from __future__ import annotations

from ..schema import INCIDENT_COLUMNS

# Accepted topic messages decoded into typed incidents (DuckDB JSON functions).
DECODED_MESSAGES_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS txt FROM crime_messages
), parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                  AND regexp_matches(txt, '\}\s*$') THEN txt END AS j
  FROM raw
), typed AS (
  SELECT "partition", "offset", j,
    json_type(j, '$.ID') AS t_id, json_type(j, '$.Beat') AS t_beat, json_type(j, '$.Year') AS t_year,
    json_type(j, '$.District') AS t_district, json_type(j, '$.Ward') AS t_ward,
    json_type(j, '$.Community_Area') AS t_ca, json_type(j, '$.X_Coordinate') AS t_x, json_type(j, '$.Y_Coordinate') AS t_y,
    json_type(j, '$.Latitude') AS t_lat, json_type(j, '$.Longitude') AS t_lon,
    json_type(j, '$.Arrest') AS t_arrest, json_type(j, '$.Domestic') AS t_domestic,
    json_type(j, '$.Date') AS t_date, json_type(j, '$.Updated_On') AS t_upd,
    json_type(j, '$.Case_Number') AS t_case, json_type(j, '$.Block') AS t_block, json_type(j, '$.IUCR') AS t_iucr,
    json_type(j, '$.Primary_Type') AS t_pt, json_type(j, '$.Description') AS t_desc,
    json_type(j, '$.Location_Description') AS t_ld, json_type(j, '$.FBI_Code') AS t_fbi, json_type(j, '$.Location') AS t_loc,
    j ->> '$.Date' AS s_date, j ->> '$.Updated_On' AS s_upd
  FROM parsed WHERE j IS NOT NULL
    AND list_bool_and(list_transform(json_keys(j), lambda k: k IN ('ID','Case_Number','Date','Block','IUCR','Primary_Type',
        'Description','Location_Description','Arrest','Domestic','Beat','District','Ward','Community_Area','FBI_Code',
        'X_Coordinate','Y_Coordinate','Year','Updated_On','Latitude','Longitude','Location')))
), ok AS (
  SELECT * FROM typed
  WHERE t_date = 'VARCHAR' AND regexp_full_match(s_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
    AND try_strptime(s_date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND (t_upd IS NULL OR t_upd = 'NULL' OR (t_upd = 'VARCHAR' AND regexp_full_match(s_upd, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         AND try_strptime(s_upd, '%Y-%m-%dT%H:%M:%S') IS NOT NULL))
    AND coalesce(t_id, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(t_beat, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(t_year, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(t_district, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(t_ward, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(t_ca, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(t_x, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(t_y, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(t_lat, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(t_lon, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(t_arrest, 'NULL') IN ('NULL', 'BOOLEAN') AND coalesce(t_domestic, 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(t_case, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_block, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(t_iucr, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_pt, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(t_desc, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_ld, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(t_fbi, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_loc, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(TRY_CAST(j ->> '$.ID' AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, true)
    AND coalesce(TRY_CAST(j ->> '$.Beat' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.Year' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.District' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.Ward' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.Community_Area' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.X_Coordinate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(TRY_CAST(j ->> '$.Y_Coordinate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)
)
SELECT "partition", "offset",
  coalesce(CAST(j ->> '$.ID' AS BIGINT), 0) AS id,
  j ->> '$.Case_Number' AS case_number,
  strptime(s_date, '%Y-%m-%dT%H:%M:%S') AS occurred_at,
  j ->> '$.Block' AS block, j ->> '$.IUCR' AS iucr, j ->> '$.Primary_Type' AS primary_type,
  j ->> '$.Description' AS description, j ->> '$.Location_Description' AS location_description,
  coalesce(CAST(j ->> '$.Arrest' AS BOOLEAN), false) AS arrest,
  coalesce(CAST(j ->> '$.Domestic' AS BOOLEAN), false) AS domestic,
  coalesce(CAST(j ->> '$.Beat' AS INTEGER), 0) AS beat,
  CAST(j ->> '$.District' AS INTEGER) AS district, CAST(j ->> '$.Ward' AS INTEGER) AS ward,
  CAST(j ->> '$.Community_Area' AS INTEGER) AS community_area,
  j ->> '$.FBI_Code' AS fbi_code,
  CAST(j ->> '$.X_Coordinate' AS INTEGER) AS x_coordinate, CAST(j ->> '$.Y_Coordinate' AS INTEGER) AS y_coordinate,
  coalesce(CAST(j ->> '$.Year' AS INTEGER), 0) AS year,
  strptime(s_upd, '%Y-%m-%dT%H:%M:%S') AS updated_on,
  CAST(j ->> '$.Latitude' AS DOUBLE) AS latitude, CAST(j ->> '$.Longitude' AS DOUBLE) AS longitude,
  j ->> '$.Location' AS location_text
FROM ok
"""


def _with_incidents(body: str) -> str:
    return f"WITH incidents AS ({DECODED_MESSAGES_SQL})\n{body}"


DAILY_DISTRICT_COUNTS_SQL = _with_incidents(
    """
SELECT count(*)::INT AS total_crimes, (count(*) FILTER (WHERE domestic))::INT AS domestic_crimes,
       district, window_start, window_start + INTERVAL 1 DAY AS window_end
FROM (SELECT *, time_bucket(INTERVAL 1 DAY, occurred_at) AS window_start FROM incidents WHERE district IS NOT NULL)
GROUP BY district, window_start
"""
)

DAILY_TOTALS_SQL = _with_incidents(
    """
SELECT district, time_bucket(INTERVAL 1 DAY, occurred_at) AS window_start, count(*)::INT AS total_crimes
FROM incidents WHERE district IS NOT NULL GROUP BY 1, 2
"""
)

SLIDING_COUNTS_SQL = _with_incidents(
    """
SELECT count(*)::INT AS total_crimes, primary_type, district,
       window_start, window_start + INTERVAL 5 HOUR AS window_end
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, occurred_at) - k * INTERVAL 30 MINUTE AS window_start
      FROM incidents, range(10) r(k) WHERE district IS NOT NULL)
GROUP BY primary_type, district, window_start
"""
)

ANOMALIES_SQL = f"SELECT * FROM ({SLIDING_COUNTS_SQL}) WHERE total_crimes > 14"

CLOSED_WINDOWS_SQL = _with_incidents(
    """
SELECT * FROM (
  SELECT count(*)::INT AS total_crimes, (count(*) FILTER (WHERE domestic))::INT AS domestic_crimes,
         district, window_start, window_start + INTERVAL 1 DAY AS window_end
  FROM (SELECT *, time_bucket(INTERVAL 1 DAY, occurred_at) AS window_start FROM incidents WHERE district IS NOT NULL)
  GROUP BY district, window_start)
WHERE window_end <= (SELECT max(occurred_at) FROM incidents)
"""
)

UNKEYED_INCIDENTS_SQL = _with_incidents(
    "SELECT count(*) AS accepted, count(*) FILTER (WHERE district IS NULL) AS without_district FROM incidents"
)

MAP_CELLS_SQL = _with_incidents(
    """
SELECT floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell, count(*) AS total_crimes
FROM incidents
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY lat_cell, lon_cell
"""
)

MAP_HOTSPOTS_SQL = f"""
WITH cells AS ({MAP_CELLS_SQL}), overall AS (
  SELECT count(*) AS n, avg(total_crimes) AS m, stddev_pop(total_crimes) AS s FROM cells
), near AS (
  SELECT c.lat_cell, c.lon_cell, c.total_crimes, sum(o.total_crimes)::BIGINT AS local_crimes, count(*) AS k
  FROM cells c JOIN cells o ON abs(c.lat_cell - o.lat_cell) <= 1 AND abs(c.lon_cell - o.lon_cell) <= 1
  GROUP BY ALL
)
SELECT lat_cell, lon_cell, total_crimes, local_crimes, round((local_crimes - m * k) / (s * sqrt((n * k - k * k) / (n - 1))), 9) AS score
FROM near, overall WHERE s > 0 AND n > k AND (local_crimes - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) > 2.576
"""

PROJECT_LOCATION_SQL = _with_incidents('SELECT "partition", "offset", latitude AS lat, longitude AS lon FROM incidents')

LATE_ROWS_SQL = _with_incidents(
    """
, arrived AS (
  SELECT i.*, m."timestamp" AS arrived_at FROM incidents i JOIN crime_messages m USING ("partition", "offset")
), seen AS (
  SELECT *, max(occurred_at) OVER (ORDER BY arrived_at, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM arrived
)
SELECT "partition", "offset", occurred_at, seen FROM seen
WHERE time_bucket(INTERVAL 1 DAY, occurred_at) + INTERVAL 1 DAY <= seen
"""
)

# Closed days with the incidents that came after they had closed.
CORRECTED_DAYS_SQL = f"""
WITH late AS (
  SELECT i.district, time_bucket(INTERVAL 1 DAY, i.occurred_at) AS window_start, count(*)::INT AS late_crimes,
    max(timezone('UTC', m."timestamp")) AS last_late_at
  FROM ({LATE_ROWS_SQL}) JOIN ({DECODED_MESSAGES_SQL}) i USING ("partition", "offset") JOIN crime_messages m USING ("partition", "offset")
  WHERE i.district IS NOT NULL GROUP BY ALL
)
SELECT c.*, coalesce(late_crimes, 0) AS late_crimes, last_late_at
FROM ({CLOSED_WINDOWS_SQL}) c LEFT JOIN late USING (district, window_start)
"""

# The geo-typed points of the map indexes.
GEO_POINTS_SQL = r"""
SELECT doc_id, index_name, lat, lon FROM (
  SELECT doc_id, index_name,
    CASE WHEN json_type(s, '$.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s ->> '$.location.lat' AS DOUBLE) END AS lat,
    CASE WHEN json_type(s, '$.location.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s ->> '$.location.lon' AS DOUBLE) END AS lon
  FROM (SELECT doc_id, index_name, CASE WHEN json_valid(source) AND regexp_matches(source, '\}\s*$') THEN source END AS s
        FROM location_docs))
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

INDEX_OVERVIEW_SQL = f"""
SELECT d.index_name, count(*) AS doc_count, count(p.doc_id) AS with_point
FROM location_docs d LEFT JOIN ({GEO_POINTS_SQL}) p USING (doc_id)
GROUP BY d.index_name
"""

INDEX_MAP_CELLS_SQL = f"""
SELECT floor(lat * 100)::BIGINT AS lat_cell, floor(lon * 100)::BIGINT AS lon_cell, count(*) AS total_crimes
FROM ({GEO_POINTS_SQL}) WHERE index_name = 'locationv2' GROUP BY 1, 2
"""

# The stored tables with their instants read as UTC wall-clock values, as the jobs hold them.
STORED_DAILY = (
    "(SELECT total_crimes, domestic_crimes, district, timezone('UTC', window_start) AS window_start,"
    " timezone('UTC', window_end) AS window_end FROM crime_per_district_day)"
)
STORED_ANOMALIES = (
    "(SELECT total_crimes, primary_type, district, timezone('UTC', window_start) AS window_start,"
    " timezone('UTC', window_end) AS window_end FROM crimes_anomaly)"
)

READ_RESULTS_SQL = f"SELECT total_crimes, domestic_crimes, district, window_start, window_end FROM {STORED_DAILY}"

ANOMALY_END_REPAIR_SQL = f"""
SELECT total_crimes, primary_type, district, window_start, window_start + INTERVAL 5 HOUR AS window_end FROM {STORED_ANOMALIES}
"""

# CSV rows typed by the record rules.
_INT_OK = r"regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS HUGEINT) BETWEEN {lo} AND {hi}"


def _int(c: str, bits: int = 32) -> str:
    lo, hi = (-(2**31), 2**31 - 1) if bits == 32 else (-(2**63), 2**63 - 1)
    ok = _INT_OK.format(c=c, lo=lo, hi=hi)
    target = "INTEGER" if bits == 32 else "BIGINT"
    return f"CASE WHEN {ok} THEN CAST(TRY_CAST(trim({c}) AS HUGEINT) AS {target}) END"


def _dbl(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        rf"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _ts(c: str) -> str:
    pattern = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])"

    def part(i: int) -> str:
        return f"CAST(regexp_extract({c}, '^{pattern}$', {i}) AS INTEGER)"

    h = part(4)
    hour24 = f"({h} % 12 + CASE WHEN upper(regexp_extract({c}, '^{pattern}$', 7)) = 'PM' THEN 12 ELSE 0 END)"
    ok = f"regexp_full_match({c}, '{pattern}') AND {h} BETWEEN 1 AND 12 AND {part(5)} BETWEEN 0 AND 59 AND {part(6)} BETWEEN 0 AND 59"
    made = (
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {part(3)}, {part(1)}, {part(2)}, {hour24}, {part(5)}, {part(6)}),"
        " '%Y-%m-%d %H:%M:%S')"
    )
    return f"CASE WHEN {ok} THEN {made} END"


CAST_NUMBERS_SQL = f"""
SELECT {_int('id', 64)} AS id, {_int('beat')} AS beat, {_int('year')} AS year, {_int('district')} AS district,
       {_int('ward')} AS ward, {_int('community_area')} AS community_area, {_int('x_coordinate')} AS x_coordinate,
       {_int('y_coordinate')} AS y_coordinate, {_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude
FROM incident_csv
"""

PARSE_FLAGS_SQL = """
SELECT id, coalesce(lower(arrest) = 'true', false) AS arrest, coalesce(lower(domestic) = 'true', false) AS domestic
FROM incident_csv
"""

PARSE_CSV_TIMESTAMPS_SQL = f"""
SELECT id, {_ts('date')} AS occurred_at, {_ts('updated_on')} AS updated_on FROM incident_csv
"""

_OPTIONAL = {
    "district": _int("district"),
    "ward": _int("ward"),
    "community_area": _int("community_area"),
    "x_coordinate": _int("x_coordinate"),
    "y_coordinate": _int("y_coordinate"),
    "latitude": _dbl("latitude"),
    "longitude": _dbl("longitude"),
}
_REQUIRED = {
    "id": _int("id", 64),
    "beat": _int("beat"),
    "year": _int("year"),
    "date": _ts("date"),
    "updated_on": _ts("updated_on"),
}
_REASONS = "list_sort(list_filter([" + ", ".join(
    [f"CASE WHEN ({e}) IS NULL THEN '{n}' END" for n, e in _REQUIRED.items()]
    + [f"CASE WHEN {n} IS NOT NULL AND {n} <> '' AND ({e}) IS NULL THEN '{n}' END" for n, e in _OPTIONAL.items()]
) + "], lambda x: x IS NOT NULL))"

VALIDATE_RECORDS_SQL = f"""
SELECT id, len(reasons) = 0 AS valid, reasons FROM (SELECT id, {_REASONS} AS reasons FROM incident_csv)
"""

ACCEPTED_CSV_SQL = f"""
SELECT {_int('id', 64)} AS id, coalesce(case_number, '') AS case_number, {_ts('date')} AS occurred_at,
  coalesce(block, '') AS block, coalesce(iucr, '') AS iucr, coalesce(primary_type, '') AS primary_type,
  coalesce(description, '') AS description, coalesce(location_description, '') AS location_description,
  coalesce(lower(arrest) = 'true', false) AS arrest, coalesce(lower(domestic) = 'true', false) AS domestic,
  {_int('beat')} AS beat, {_int('district')} AS district, {_int('ward')} AS ward,
  {_int('community_area')} AS community_area, coalesce(fbi_code, '') AS fbi_code,
  {_int('x_coordinate')} AS x_coordinate, {_int('y_coordinate')} AS y_coordinate, {_int('year')} AS year,
  {_ts('updated_on')} AS updated_on, {_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude,
  coalesce(location, '') AS location_text
FROM incident_csv WHERE len({_REASONS}) = 0
"""

CSV_DAILY_DISTRICT_COUNTS_SQL = f"""
SELECT count(*)::INT AS total_crimes, (count(*) FILTER (WHERE domestic))::INT AS domestic_crimes,
       district, window_start, window_start + INTERVAL 1 DAY AS window_end
FROM (SELECT *, time_bucket(INTERVAL 1 DAY, occurred_at) AS window_start FROM ({ACCEPTED_CSV_SQL}) WHERE district IS NOT NULL)
GROUP BY district, window_start
"""

CSV_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT count(*)::INT AS total_crimes, primary_type, district,
         window_start, window_start + INTERVAL 5 HOUR AS window_end
  FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, occurred_at) - k * INTERVAL 30 MINUTE AS window_start
        FROM ({ACCEPTED_CSV_SQL}), range(10) r(k) WHERE district IS NOT NULL)
  GROUP BY primary_type, district, window_start)
WHERE total_crimes > 14
"""

DAILY_UPSERT_SQL = f"""
WITH fresh AS ({DAILY_DISTRICT_COUNTS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM {STORED_DAILY} s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.district = s.district AND f.window_start = s.window_start)
"""

ANOMALY_UPSERT_SQL = f"""
WITH fresh AS ({ANOMALIES_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM {STORED_ANOMALIES} s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.primary_type = s.primary_type AND f.district = s.district
                  AND f.window_start = s.window_start)
"""

CSV_DAILY_BACKFILL_UPSERT_SQL = f"""
WITH fresh AS ({CSV_DAILY_DISTRICT_COUNTS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM {STORED_DAILY} s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.district = s.district AND f.window_start = s.window_start)
"""

DISTRICT_DAY_RECONCILIATION_SQL = f"""
WITH fresh AS ({DAILY_DISTRICT_COUNTS_SQL})
SELECT coalesce(s.district, f.district) AS district, coalesce(s.window_start, f.window_start) AS window_start,
       s.total_crimes AS stored_total, s.domestic_crimes AS stored_domestic, s.window_end AS stored_end,
       f.total_crimes AS recomputed_total, f.domestic_crimes AS recomputed_domestic, f.window_end AS recomputed_end,
       CASE WHEN f.district IS NULL THEN 'not_in_topic' WHEN s.district IS NULL THEN 'missing_in_store' ELSE 'differs' END AS status
FROM {STORED_DAILY} s FULL OUTER JOIN fresh f ON s.district = f.district AND s.window_start = f.window_start
WHERE f.district IS NULL OR s.district IS NULL
   OR s.total_crimes IS DISTINCT FROM f.total_crimes OR s.domestic_crimes IS DISTINCT FROM f.domestic_crimes
   OR s.window_end IS DISTINCT FROM f.window_end
"""

# The monthly report over the latest version of each accepted incident; ties go to the greater values, column by column.
_VERSION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("updated_on", *(c for c in INCIDENT_COLUMNS if c not in ("id", "updated_on"))))
MONTHLY_REPORT_SQL = f"""
WITH accepted AS ({ACCEPTED_CSV_SQL}), latest AS (
  SELECT *, date_trunc('month', occurred_at)::DATE AS month FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_VERSION_ORDER}) = 1
), scoped AS (
  SELECT month, 'all' AS scope, 0 AS district, '' AS primary_type, arrest, domestic FROM latest
  UNION ALL SELECT month, 'type', 0, primary_type, arrest, domestic FROM latest
  UNION ALL SELECT month, 'district', district, '', arrest, domestic FROM latest WHERE district IS NOT NULL
  UNION ALL SELECT month, 'district_type', district, primary_type, arrest, domestic FROM latest WHERE district IS NOT NULL
), counted AS (
  SELECT month, scope, district, primary_type, count(*) AS incidents,
    count(*) FILTER (arrest) AS arrests, count(*) FILTER (domestic) AS domestic
  FROM scoped GROUP BY ALL
)
SELECT c.*, coalesce(p.incidents, 0) AS previous_incidents
FROM counted c LEFT JOIN counted p
  ON p.month = c.month - INTERVAL 1 MONTH AND p.scope = c.scope AND p.district = c.district AND p.primary_type = c.primary_type
"""

INDEX_PAGES_SQL = """
SELECT index_name, (n - 1) // 10 + 1 AS page, (n - 1) % 10 + 1 AS position, doc_id, source
FROM (SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY doc_id) AS n FROM location_docs)
"""

ORACLES: dict[str, str] = {
    "monthly_report": MONTHLY_REPORT_SQL,
    "index_pages": INDEX_PAGES_SQL,
    "decode_json": DECODED_MESSAGES_SQL,
    "daily_district_counts": DAILY_DISTRICT_COUNTS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "sliding_counts": SLIDING_COUNTS_SQL,
    "anomalies": ANOMALIES_SQL,
    "closed_windows": CLOSED_WINDOWS_SQL,
    "unkeyed_incidents": UNKEYED_INCIDENTS_SQL,
    "map_cells": MAP_CELLS_SQL,
    "project_location": PROJECT_LOCATION_SQL,
    "late_rows": LATE_ROWS_SQL,
    "geo_points": GEO_POINTS_SQL,
    "index_overview": INDEX_OVERVIEW_SQL,
    "index_map_cells": INDEX_MAP_CELLS_SQL,
    "read_results": READ_RESULTS_SQL,
    "anomaly_end_repair": ANOMALY_END_REPAIR_SQL,
    "cast_numbers": CAST_NUMBERS_SQL,
    "parse_flags": PARSE_FLAGS_SQL,
    "parse_csv_timestamps": PARSE_CSV_TIMESTAMPS_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
    "csv_load_incidents": ACCEPTED_CSV_SQL,
    "csv_daily_district_counts": CSV_DAILY_DISTRICT_COUNTS_SQL,
    "csv_anomalies": CSV_ANOMALIES_SQL,
    "daily_upsert": DAILY_UPSERT_SQL,
    "batched_db_write": DAILY_DISTRICT_COUNTS_SQL,
    "anomaly_upsert": ANOMALY_UPSERT_SQL,
    "csv_daily_backfill_upsert": CSV_DAILY_BACKFILL_UPSERT_SQL,
    "district_day_reconciliation": DISTRICT_DAY_RECONCILIATION_SQL,
}
