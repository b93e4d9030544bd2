"""Plain-SQL statements of what the main jobs return, for checking the Spark plans.

Each constant is a complete DuckDB query over the raw tables registered as views under their
table names (``trip_lines``, ``complaint_lines``, ``weather_lines``, ``zone_grid``,
``zone_station_map``, ``zone_lookup``). They state the rules directly — including the nearest
zone by pairing every position with every grid point — so they are slow on large inputs and
serve as tests only. The shared steps are written once as common table expressions.
"""

from __future__ import annotations

_INT = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"
_DBL = "CASE WHEN NOT isnan(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"
_TS = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
       "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def _pick(name: str) -> str:
    """Field text of a trip column by layout (1-based positions)."""
    coords = dict(vendor=1, pickup=2, dropoff=3, passengers=4, distance=5, pickup_lon=6,
                  pickup_lat=7, rate=8, flag=9, dropoff_lon=10, dropoff_lat=11, payment=12,
                  fare=13, extra=14, mta_tax=15, tip=16, tolls=17)
    zones = dict(vendor=1, pickup=2, dropoff=3, passengers=4, distance=5, rate=6, flag=7,
                 pickup_zone=8, dropoff_zone=9, payment=10, fare=11, extra=12, mta_tax=13,
                 tip=14, tolls=15, surcharge=16, total=17)
    layouts = [dict(coords, total=18), dict(coords, surcharge=18, total=19), zones, zones]
    arms = " ".join(f"WHEN layout = {i} THEN f[{lay[name]}]" for i, lay in enumerate(layouts)
                    if name in lay)
    return f"(CASE {arms} END)" if arms else "CAST(NULL AS VARCHAR)"


_P = _pick

TRIP_LINE_STEPS = f"""
yellow AS (
  SELECT source_file, line,
         CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS year,
         CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS month,
         string_split(line, ',') AS f
  FROM trip_lines
  WHERE regexp_matches(source_file, 'yellow_tripdata_[0-9]{{4}}-[0-9]{{2}}')
),
tagged AS (
  SELECT *,
    CASE WHEN year*100+month <= 201412 THEN 0
         WHEN year*100+month BETWEEN 201501 AND 201606 THEN 1
         WHEN year*100+month BETWEEN 201607 AND 201612 THEN 2
         WHEN year*100+month BETWEEN 201701 AND 201712 THEN 3 END AS layout,
    CASE WHEN year*100+month <= 201412 THEN 18
         WHEN year*100+month BETWEEN 201501 AND 201612 THEN 19
         WHEN year*100+month BETWEEN 201701 AND 201712 THEN 17 END AS expected
  FROM yellow
),
statused AS (
  SELECT *,
    CASE WHEN line = '' THEN 'blank'
         WHEN starts_with(lower(f[1]), 'vendor') THEN 'header'
         WHEN expected IS NULL OR len(f) <> expected THEN 'width' END AS status
  FROM tagged
),
harmonized AS (
  SELECT source_file, line, year, month, layout,
    CASE {_P('vendor')} WHEN '1' THEN 'CMT' WHEN '2' THEN 'VTS' WHEN '3' THEN 'DDS'
         WHEN 'CMT' THEN 'CMT' WHEN 'VTS' THEN 'VTS' WHEN 'DDS' THEN 'DDS' END AS vendor_name,
    {_TS.format(x=_P('pickup'))} AS pickup_datetime,
    {_TS.format(x=_P('dropoff'))} AS dropoff_datetime,
    CASE WHEN {_INT.format(x=_P('passengers'))} <= 9 THEN {_INT.format(x=_P('passengers'))} END AS passenger_count,
    {_DBL.format(x=_P('distance'))} AS trip_distance,
    {_DBL.format(x=_P('pickup_lon'))} AS pickup_longitude,
    {_DBL.format(x=_P('pickup_lat'))} AS pickup_latitude,
    CASE {_INT.format(x=_P('rate'))} WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
         WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END AS rate_code,
    CASE {_P('flag')} WHEN '1' THEN 'Stored' WHEN 'Y' THEN 'Stored' WHEN '0' THEN 'Not a stored'
         WHEN 'N' THEN 'Not a stored' END AS store_and_fwd_flag,
    {_DBL.format(x=_P('dropoff_lon'))} AS dropoff_longitude,
    {_DBL.format(x=_P('dropoff_lat'))} AS dropoff_latitude,
    CASE upper(trim({_P('payment')}))
         WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card' WHEN 'CRD' THEN 'Credit card'
         WHEN '2' THEN 'Cash' WHEN 'CAS' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CSH' THEN 'Cash'
         WHEN '3' THEN 'No charge' WHEN 'NO CHARGE' THEN 'No charge' WHEN 'NO' THEN 'No charge' WHEN 'NOC' THEN 'No charge'
         WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
         WHEN '5' THEN 'Unknown' WHEN 'NA' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown'
         WHEN '6' THEN 'Voided trip' END AS payment_type,
    {_DBL.format(x=_P('fare'))} AS fare_amount,
    {_DBL.format(x=_P('extra'))} AS extra,
    {_DBL.format(x=_P('mta_tax'))} AS mta_tax,
    {_DBL.format(x=_P('tip'))} AS tip_amount,
    {_DBL.format(x=_P('tolls'))} AS tolls_amount,
    CASE WHEN layout = 0 THEN 0.0 ELSE {_DBL.format(x=_P('surcharge'))} END AS improvement_surcharge,
    {_DBL.format(x=_P('total'))} AS total_amount,
    {_INT.format(x=_P('pickup_zone'))} AS pickup_location_id,
    {_INT.format(x=_P('dropoff_zone'))} AS dropoff_location_id
  FROM statused WHERE status IS NULL
),
positions AS (
  SELECT DISTINCT pickup_longitude AS lon, pickup_latitude AS lat FROM harmonized
  WHERE layout <= 1 AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude <> 0
  UNION
  SELECT DISTINCT dropoff_longitude, dropoff_latitude FROM harmonized
  WHERE layout <= 1 AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0
),
nearest AS (
  SELECT p.lon, p.lat,
         arg_min(g.zone_id, {{'d': (p.lon - g.lon) * (p.lon - g.lon) + (p.lat - g.lat) * (p.lat - g.lat),
                             'o': g.ordinal}}) AS zone_id
  FROM positions p CROSS JOIN zone_grid g GROUP BY p.lon, p.lat
),
clean AS (
  SELECT h.* REPLACE (
      CASE WHEN h.layout <= 1 THEN pu.zone_id ELSE h.pickup_location_id END AS pickup_location_id,
      CASE WHEN h.layout <= 1 THEN do_.zone_id ELSE h.dropoff_location_id END AS dropoff_location_id)
  FROM harmonized h
  LEFT JOIN nearest pu ON h.layout <= 1 AND pu.lon = h.pickup_longitude AND pu.lat = h.pickup_latitude
  LEFT JOIN nearest do_ ON h.layout <= 1 AND do_.lon = h.dropoff_longitude AND do_.lat = h.dropoff_latitude
),
station_of_zone AS (SELECT zone_id, min(station) AS station FROM zone_station_map GROUP BY zone_id),
abs_amounts AS (
  SELECT c.* REPLACE (abs(fare_amount) AS fare_amount, abs(extra) AS extra, abs(mta_tax) AS mta_tax,
      abs(tip_amount) AS tip_amount, abs(tolls_amount) AS tolls_amount, abs(total_amount) AS total_amount,
      CASE WHEN year(pickup_datetime) < 2015 THEN 0.0 ELSE 0.3 END AS improvement_surcharge),
    CASE WHEN c.year <= 2015 THEN
      CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR pickup_longitude = 0 THEN NULL
           ELSE (SELECT name FROM (VALUES ('Central Park', -73.965816, 40.782483, 0),
                                          ('La Guardia', -73.874009, 40.776212, 1),
                                          ('JFK', -73.779180, 40.640773, 2)) s(name, x, y, o)
                 ORDER BY (x - pickup_longitude) * (x - pickup_longitude) + (y - pickup_latitude) * (y - pickup_latitude), o
                 LIMIT 1) END
    ELSE m.station END AS station,
    c.year <= 2015 AS early,
    m.station IS NULL AS unmatched
  FROM clean c LEFT JOIN station_of_zone m ON m.zone_id = c.pickup_location_id
),
screened_all AS (
  SELECT *,
    CASE WHEN early AND NOT (
              (pickup_longitude IS NULL OR (pickup_longitude > -74.3 AND pickup_longitude < -73.0))
          AND (pickup_latitude IS NULL OR (pickup_latitude > 40 AND pickup_latitude < 41))
          AND (dropoff_longitude IS NULL OR (dropoff_longitude > -74.3 AND dropoff_longitude < -73.0))
          AND (dropoff_latitude IS NULL OR (dropoff_latitude > 40 AND dropoff_latitude < 41))) THEN 'box'
         WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 100 AND fare_amount < 500 AND extra < 100
              AND mta_tax < 100 AND tip_amount < 200 AND tolls_amount < 100 AND total_amount < 1000, false) THEN 'range'
         WHEN NOT early AND unmatched THEN 'station' END AS reject
  FROM abs_amounts
),
screened AS (SELECT * FROM screened_all WHERE reject IS NULL),
located_trips AS (SELECT * FROM screened WHERE station IS NOT NULL)
"""

TRIP_COLS = """vendor_name, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
  pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude,
  dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, pickup_location_id, dropoff_location_id, year, month"""

HARMONIZED_TRIPS = f"WITH {TRIP_LINE_STEPS} SELECT {TRIP_COLS} FROM harmonized"
CLEAN_TRIPS = f"WITH {TRIP_LINE_STEPS} SELECT {TRIP_COLS} FROM clean"
SCREENED_TRIPS = f"WITH {TRIP_LINE_STEPS} SELECT {TRIP_COLS}, station FROM screened"
REJECTED_TRIP_LINES = f"""WITH {TRIP_LINE_STEPS}
SELECT source_file, line, status AS reason FROM statused WHERE status IS NOT NULL
UNION ALL
SELECT source_file, line, reject FROM screened_all WHERE reject IS NOT NULL"""

_DATE = "(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)"


def _repair(d: str, t: str) -> str:
    year = (f"CASE WHEN TRY_CAST(substr({d}, 7, 2) AS INTEGER) <= 10 AND TRY_CAST(substr({d}, 9, 2) AS INTEGER) <= 17 "
            f"THEN 2000 + TRY_CAST(substr({d}, 9, 2) AS INTEGER) ELSE TRY_CAST(substr({d}, 7, 4) AS INTEGER) END")
    hour = f"CASE WHEN {t} = '24:00:00' THEN 0 ELSE TRY_CAST(substr({t}, 1, 2) AS INTEGER) END"
    stamp = (f"try_strptime(lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || substr({d}, 1, 2) || '-' || substr({d}, 4, 2) || ' ' || "
             f"lpad(CAST({hour} AS VARCHAR), 2, '0') || substr({t}, 3, 6), '%Y-%m-%d %H:%M:%S')")
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"AND regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN {stamp} END)")


def _bad_date(x: str) -> str:
    return (f"(coalesce({x} = '', true) OR (substr({x}, 7, 2) NOT IN ('19', '20') "
            f"AND coalesce(TRY_CAST(substr({x}, 9, 2) AS INTEGER) > 17, false)))")


_TEXT = ["offense_code", "offense_description", "pd_code", "pd_description", "completed_code",
         "offense_level", "jurisdiction", "borough", "precinct", "location_description",
         "premises_description", "park_name", "nycha"]

COMPLAINT_STEPS = f"""
cparts AS (
  SELECT source_file, line,
    list_transform(string_split(line, '"'), lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END) AS segs
  FROM complaint_lines
),
cjoined AS (
  SELECT source_file, line,
    list_transform(string_split(array_to_string(
      list_transform(segs, lambda x, i: CASE WHEN i % 2 = 1 AND x = '' AND i > 1 AND i < len(segs) THEN '"' ELSE x END), ''), ','),
      lambda y: replace(y, chr(1), ',')) AS f
  FROM cparts
),
cstatus AS (
  SELECT *, CASE WHEN f[1] = 'CMPLNT_NUM' THEN 'header' WHEN len(f) < 23 THEN 'width'
                 WHEN {_bad_date('f[2]')} OR {_bad_date('f[4]')} OR {_bad_date('f[6]')} THEN 'dates' END AS reason
  FROM cjoined
),
ctyped AS (
  SELECT nullif(f[1], '') AS complaint_id,
    {_repair('f[2]', 'f[3]')} AS start_datetime,
    {_repair('f[4]', 'f[5]')} AS end_datetime,
    {_DATE.format(x='f[6]')} AS reported_date,
    {", ".join(f"nullif(f[{7 + i}], '') AS {n}" for i, n in enumerate(_TEXT))},
    {_DBL.format(x='f[22]')} AS latitude,
    {_DBL.format(x='f[23]')} AS longitude
  FROM cstatus WHERE reason IS NULL
),
cpositions AS (
  SELECT DISTINCT longitude AS lon, latitude AS lat FROM ctyped
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0
),
cnearest AS (
  SELECT p.lon, p.lat,
         arg_min({{'zone_id': g.zone_id, 'ordinal': g.ordinal,
                  'dist2': (p.lon - g.lon) * (p.lon - g.lon) + (p.lat - g.lat) * (p.lat - g.lat)}},
                 {{'d': (p.lon - g.lon) * (p.lon - g.lon) + (p.lat - g.lat) * (p.lat - g.lat),
                  'o': g.ordinal}}) AS best
  FROM cpositions p CROSS JOIN zone_grid g GROUP BY p.lon, p.lat
),
complaints AS (
  SELECT c.*, n.best.zone_id AS zone_id,
    CASE WHEN n.best IS NULL THEN NULL
         ELSE (SELECT name FROM (VALUES ('Central Park', -73.965816, 40.782483, 0),
                                        ('La Guardia', -73.874009, 40.776212, 1),
                                        ('JFK', -73.779180, 40.640773, 2)) s(name, x, y, o)
               ORDER BY (x - c.longitude) * (x - c.longitude) + (y - c.latitude) * (y - c.latitude), o
               LIMIT 1) END AS station
  FROM ctyped c LEFT JOIN cnearest n ON n.lon = c.longitude AND n.lat = c.latitude
),
located_complaints AS (SELECT * FROM complaints WHERE station IS NOT NULL)
"""

CLEAN_COMPLAINTS = f"""WITH {COMPLAINT_STEPS}
SELECT complaint_id, start_datetime, end_datetime, reported_date, {", ".join(_TEXT)},
       latitude, longitude, zone_id, station FROM complaints"""
REJECTED_COMPLAINT_LINES = f"""WITH {COMPLAINT_STEPS}
SELECT source_file, line, reason FROM cstatus WHERE reason IS NOT NULL"""

ZONE_ACTIVITY = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS},
p AS (SELECT pickup_location_id AS zone_id, count(*) AS n_pickups FROM located_trips WHERE year = 2014 GROUP BY 1),
c AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1),
t AS (SELECT count(*) AS total FROM located_complaints)
SELECT p.zone_id, n_pickups, n_complaints, n_complaints / total AS complaint_share
FROM p JOIN c USING (zone_id), t"""

COMPLAINTS_PER_ZONE = f"""WITH {COMPLAINT_STEPS},
c AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1),
t AS (SELECT count(*) AS total FROM located_complaints)
SELECT zone_id, n_complaints, n_complaints / total AS share FROM c, t"""

COMPLAINTS_PER_ZONE_YEAR = f"""WITH {COMPLAINT_STEPS}
SELECT CAST(year(start_datetime) AS INTEGER) AS year, zone_id, count(*) AS n_complaints
FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2"""

PICKUPS_PER_ZONE_YEAR = f"""WITH {TRIP_LINE_STEPS}
SELECT year, pickup_location_id AS zone_id, count(*) AS n_pickups
FROM located_trips WHERE year BETWEEN 2009 AND 2016 GROUP BY 1, 2"""

_WEATHER = [("air_temp_celsius", 14, "v / 10"), ("dew_point_temp_celsius", 20, "v / 10"),
            ("sea_level_pressure", 26, "v / 10"), ("wind_direction", 32, "v"),
            ("wind_speed_km_hr", 38, "v * 0.36"), ("liquid_precipitation_mm_one_hour", 50, "rain"),
            ("liquid_precipitation_mm_six_hours", 56, "rain")]


def _reading(name: str, start: int, rule: str) -> str:
    raw = f"TRY_CAST(trim(substr(line, {start}, 6)) AS DOUBLE)"
    v = f"(CASE WHEN NOT isnan({raw}) AND {raw} <> -9999 THEN {raw} END)"
    if rule == "rain":
        expr = f"CASE WHEN {v} = -1 THEN 0.0 ELSE {v} / 10 END"
    else:
        expr = rule.replace("v", v)
    return f"{expr} AS {name}"


WEATHER_STEPS = f"""
wlines AS (
  SELECT line, regexp_extract(source_file, '([0-9]+)-([0-9]+)-([0-9]+)[^/]*$', 1) AS usaf
  FROM weather_lines
),
wcut AS (
  SELECT CASE usaf WHEN '725053' THEN 'Central Park' WHEN '725033' THEN 'Central Park'
                   WHEN '725030' THEN 'La Guardia' WHEN '744860' THEN 'JFK' END AS station,
    usaf, line,
    try_strptime(trim(substr(line, 1, 4)) || '-' || trim(substr(line, 6, 2)) || '-' || trim(substr(line, 9, 2))
                 || ' ' || trim(substr(line, 12, 2)), '%Y-%m-%d %H') AS time,
    CASE WHEN NOT isnan(TRY_CAST(trim(substr(line, 44, 6)) AS DOUBLE)) AND TRY_CAST(trim(substr(line, 44, 6)) AS DOUBLE) <> -9999
         THEN trim(substr(line, 44, 6)) END AS sky_condition_total_coverage_code,
    {", ".join(_reading(*r) for r in _WEATHER)}
  FROM wlines
),
weather AS (
  SELECT * EXCLUDE (rn, usaf, line) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, time
                ORDER BY CASE usaf WHEN '725053' THEN 1 WHEN '725033' THEN 2 ELSE 3 END, line) AS rn
    FROM wcut WHERE station IS NOT NULL AND time IS NOT NULL) WHERE rn = 1
)
"""

CLEAN_WEATHER = f"""WITH {WEATHER_STEPS}
SELECT station, time, sky_condition_total_coverage_code, air_temp_celsius, dew_point_temp_celsius,
       sea_level_pressure, wind_direction, wind_speed_km_hr, liquid_precipitation_mm_one_hour,
       liquid_precipitation_mm_six_hours FROM weather"""

DAILY_RAINFALL = f"""WITH {WEATHER_STEPS}
SELECT CAST(time AS DATE) AS date, sum(liquid_precipitation_mm_one_hour) AS rain_mm,
       count(liquid_precipitation_mm_one_hour) AS n_readings
FROM weather WHERE time >= TIMESTAMP '2009-01-01' GROUP BY 1"""

# --- audits and profiles -------------------------------------------------------------------

TRIP_CODE_DECODING = f"""WITH {TRIP_LINE_STEPS},
kept AS (SELECT * FROM statused WHERE status IS NULL),
raw AS (
  SELECT 'vendor' AS field, {_P('vendor')} AS raw FROM kept
  UNION ALL SELECT 'rate_code', {_P('rate')} FROM kept
  UNION ALL SELECT 'store_flag', {_P('flag')} FROM kept
  UNION ALL SELECT 'payment', {_P('payment')} FROM kept
)
SELECT field, raw,
  CASE field
    WHEN 'vendor' THEN CASE raw WHEN '1' THEN 'CMT' WHEN '2' THEN 'VTS' WHEN '3' THEN 'DDS'
         WHEN 'CMT' THEN 'CMT' WHEN 'VTS' THEN 'VTS' WHEN 'DDS' THEN 'DDS' END
    WHEN 'rate_code' THEN CASE {_INT.format(x='raw')} WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK'
         WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
         WHEN 6 THEN 'Group ride' END
    WHEN 'store_flag' THEN CASE raw WHEN '1' THEN 'Stored' WHEN 'Y' THEN 'Stored'
         WHEN '0' THEN 'Not a stored' WHEN 'N' THEN 'Not a stored' END
    ELSE CASE upper(trim(raw))
         WHEN '1' THEN 'Credit card' WHEN 'CRE' THEN 'Credit card' WHEN 'CREDIT' THEN 'Credit card' WHEN 'CRD' THEN 'Credit card'
         WHEN '2' THEN 'Cash' WHEN 'CAS' THEN 'Cash' WHEN 'CASH' THEN 'Cash' WHEN 'CSH' THEN 'Cash'
         WHEN '3' THEN 'No charge' WHEN 'NO CHARGE' THEN 'No charge' WHEN 'NO' THEN 'No charge' WHEN 'NOC' THEN 'No charge'
         WHEN '4' THEN 'Dispute' WHEN 'DIS' THEN 'Dispute' WHEN 'DISPUTE' THEN 'Dispute'
         WHEN '5' THEN 'Unknown' WHEN 'NA' THEN 'Unknown' WHEN 'UNK' THEN 'Unknown'
         WHEN '6' THEN 'Voided trip' END END AS decoded,
  count(*) AS n_lines
FROM raw GROUP BY field, raw"""

HEADER_DRIFT = """
WITH h AS (
  SELECT source_file, string_split(line, ',') AS parts FROM trip_lines
  WHERE starts_with(lower(trim(split_part(line, ',', 1))), 'vendor')
     OR starts_with(lower(trim(split_part(line, ',', 1))), 'dispatching')
)
SELECT source_file, regexp_extract(source_file, '([^/]*)_tripdata_', 1) AS fleet,
       regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS period,
       CAST(i - 1 AS INTEGER) AS position,
       regexp_replace(parts[i], '^\\s+|\\s+$', '', 'g') AS column_name,
       CAST(len(parts) AS INTEGER) AS n_fields
FROM h, range(1, len(parts) + 1) r(i)"""

PROFILE_TRIP_NUMERIC = f"""WITH {TRIP_LINE_STEPS},
long AS (
  UNPIVOT (SELECT CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, pickup_longitude,
                  pickup_latitude, dropoff_longitude, dropoff_latitude, fare_amount, extra, mta_tax,
                  tip_amount, tolls_amount, improvement_surcharge, total_amount FROM clean)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT c.column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT unnest(['passenger_count', 'trip_distance', 'pickup_longitude', 'pickup_latitude',
        'dropoff_longitude', 'dropoff_latitude', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
        'tolls_amount', 'improvement_surcharge', 'total_amount']) AS column_name) c
LEFT JOIN long USING (column_name) GROUP BY c.column_name"""

PROFILE_TRIP_DOMAINS = f"""WITH {TRIP_LINE_STEPS}
SELECT 'vendor_name' AS column_name, vendor_name AS value, count(*) AS n_rows FROM clean GROUP BY 2
UNION ALL SELECT 'rate_code', rate_code, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type, count(*) FROM clean GROUP BY 2"""

REPAIR_FARE_SIGNS = f"""WITH {TRIP_LINE_STEPS},
cents AS (
  SELECT *,
    coalesce(CAST(fare_amount AS DECIMAL(20,2)), 0) AS c1, coalesce(CAST(extra AS DECIMAL(20,2)), 0) AS c2,
    coalesce(CAST(mta_tax AS DECIMAL(20,2)), 0) AS c3, coalesce(CAST(tip_amount AS DECIMAL(20,2)), 0) AS c4,
    coalesce(CAST(tolls_amount AS DECIMAL(20,2)), 0) AS c5,
    coalesce(CAST(improvement_surcharge AS DECIMAL(20,2)), 0) AS c6
  FROM clean
),
flag AS (
  SELECT *, coalesce(total_amount < 0 AND c1 <= 0 AND c2 <= 0 AND c3 <= 0 AND c4 <= 0 AND c5 <= 0 AND c6 <= 0
                     AND c1 + c2 + c3 + c4 + c5 + c6 = CAST(total_amount AS DECIMAL(20,2)), false) AS sign_repaired
  FROM cents
)
SELECT vendor_name, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
  pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude,
  dropoff_latitude, payment_type,
  CASE WHEN sign_repaired THEN -fare_amount ELSE fare_amount END AS fare_amount,
  CASE WHEN sign_repaired THEN -extra ELSE extra END AS extra,
  CASE WHEN sign_repaired THEN -mta_tax ELSE mta_tax END AS mta_tax,
  CASE WHEN sign_repaired THEN -tip_amount ELSE tip_amount END AS tip_amount,
  CASE WHEN sign_repaired THEN -tolls_amount ELSE tolls_amount END AS tolls_amount,
  CASE WHEN sign_repaired THEN -improvement_surcharge ELSE improvement_surcharge END AS improvement_surcharge,
  CASE WHEN sign_repaired THEN -total_amount ELSE total_amount END AS total_amount,
  pickup_location_id, dropoff_location_id, year, month, sign_repaired
FROM flag"""

NEAREST_GRID_ZONE = f"""WITH {TRIP_LINE_STEPS},
pu AS (SELECT DISTINCT pickup_longitude AS lon, pickup_latitude AS lat FROM harmonized
       WHERE layout <= 1 AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude <> 0),
best AS (
  SELECT p.lon, p.lat,
         arg_min({{'ordinal': g.ordinal, 'zone_id': g.zone_id,
                  'dist2': (p.lon - g.lon) * (p.lon - g.lon) + (p.lat - g.lat) * (p.lat - g.lat)}},
                 {{'d': (p.lon - g.lon) * (p.lon - g.lon) + (p.lat - g.lat) * (p.lat - g.lat), 'o': g.ordinal}}) AS b
  FROM pu p CROSS JOIN zone_grid g GROUP BY p.lon, p.lat
)
SELECT lon AS pickup_longitude, lat AS pickup_latitude, b.ordinal AS ordinal, b.zone_id AS zone_id,
       b.dist2 AS dist2 FROM best"""

NEAREST_GRID_POINT_COMPLAINTS = f"""WITH {COMPLAINT_STEPS}
SELECT lon AS longitude, lat AS latitude, best.ordinal AS ordinal, best.zone_id AS zone_id,
       best.dist2 AS dist2 FROM cnearest"""

OFFENSE_LEVEL_PAIRS = f"""WITH {COMPLAINT_STEPS}
SELECT offense_level, offense_description, count(*) AS n_complaints FROM complaints GROUP BY 1, 2"""

# --- complaint tables ----------------------------------------------------------------------

COMPLAINTS_PER_STATION = f"""WITH {COMPLAINT_STEPS}
SELECT station, count(*) AS n_complaints FROM located_complaints GROUP BY 1"""

COMPLAINT_SHARES = f"""WITH {COMPLAINT_STEPS},
c AS (SELECT zone_id, station, offense_level, count(*) AS n_complaints FROM located_complaints GROUP BY ALL)
SELECT zone_id, station, offense_level, n_complaints,
       n_complaints / (SELECT count(*) FROM located_complaints) AS share FROM c"""

RANK_ZONES_BY_COMPLAINTS = f"""WITH {COMPLAINT_STEPS},
c AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1)
SELECT zone_id, n_complaints,
       CAST(row_number() OVER (ORDER BY n_complaints DESC, zone_id) AS INTEGER) AS rank FROM c"""

COMPLAINTS_PER_YEAR = f"""WITH {COMPLAINT_STEPS}
SELECT CAST(year(start_datetime) AS INTEGER) AS year, count(*) AS n_complaints
FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1"""

COMPLAINTS_PER_YEAR_SEVERITY = f"""WITH {COMPLAINT_STEPS}
SELECT CAST(year(start_datetime) AS INTEGER) AS year, offense_level, count(*) AS n_complaints
FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2"""

_QUINTILE = """
  SELECT {keys}, v, k,
    sum(k) OVER (PARTITION BY {keys} ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    sum(k) OVER (PARTITION BY {keys}) AS n
  FROM (SELECT {keys}, {value} AS v, count(*) AS k FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL)
"""


def _classes(source: str, keys: str, value: str) -> str:
    """Statement of the tie-safe quintile class of ``value`` within groups of ``keys``."""
    return f"""(
  SELECT {keys}, v, CAST(1 + coalesce(sum(is_cut) OVER (PARTITION BY {keys} ORDER BY v
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cls
  FROM (SELECT *, CASE WHEN floor((c - k) * 5 / n) + 1 <= least(floor(c * 5 / n), 4) THEN 1 ELSE 0 END AS is_cut
        FROM ({_QUINTILE.format(keys=keys, value=value, source=source)})))"""


COMPLAINT_QUINTILES = f"""WITH {COMPLAINT_STEPS},
czy AS (SELECT CAST(year(start_datetime) AS INTEGER) AS year, zone_id, count(*) AS n_complaints
        FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2),
cls AS {_classes('czy', 'year', 'n_complaints')}
SELECT czy.year, zone_id, n_complaints, cls AS complaint_class
FROM czy JOIN cls ON cls.year = czy.year AND cls.v = czy.n_complaints"""

ZONE_DIMENSION = """
SELECT zone_id, min(zone) AS zone, min(borough) AS borough,
       bool_or(coalesce(contains(zone, 'Airport') OR borough = 'EWR' OR borough IS NULL, true)) AS excluded
FROM zone_lookup WHERE zone_id IS NOT NULL GROUP BY zone_id"""

COMPLETE_ZONE_CLASSES = f"""WITH {COMPLAINT_STEPS},
czy AS (SELECT CAST(year(start_datetime) AS INTEGER) AS year, zone_id, count(*) AS n_complaints
        FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2),
cls AS {_classes('czy', 'year', 'n_complaints')},
q AS (SELECT czy.year, zone_id, cls FROM czy JOIN cls ON cls.year = czy.year AND cls.v = czy.n_complaints),
zones AS ({ZONE_DIMENSION})
SELECT CAST(y AS INTEGER) AS year, z.zone_id, coalesce(q.cls, 1) AS complaint_class
FROM zones z CROSS JOIN range(2009, 2017) r(y) LEFT JOIN q ON q.year = y AND q.zone_id = z.zone_id"""

_PANEL_STEPS = f"""
pzy AS (SELECT year, pickup_location_id AS zone_id, count(*) AS n_pickups FROM located_trips
        WHERE year BETWEEN 2009 AND 2016 GROUP BY 1, 2),
czy AS (SELECT CAST(year(start_datetime) AS INTEGER) AS year, zone_id, count(*) AS n_complaints
        FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2),
zones AS ({ZONE_DIMENSION}),
panel AS (SELECT p.year, p.zone_id, z.zone, z.borough, p.n_pickups, c.n_complaints
          FROM pzy p LEFT JOIN czy c USING (year, zone_id) LEFT JOIN zones z USING (zone_id))
"""

ZONE_YEAR_PANEL = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_PANEL_STEPS}
SELECT year, zone_id, zone, borough, n_pickups, n_complaints FROM panel"""

PICKUPS_PER_COMPLAINT = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_PANEL_STEPS}
SELECT year, zone_id, n_pickups, n_complaints,
       ((2 * n_pickups + n_complaints) // (2 * n_complaints)) / 100.0 AS ratio FROM panel"""

BOROUGH_QUINTILES = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_PANEL_STEPS},
rows_ AS (SELECT * FROM panel WHERE borough IS NOT NULL),
pc AS {_classes('rows_', 'year, borough', 'n_pickups')},
cc AS {_classes('rows_', 'year, borough', 'n_complaints')}
SELECT r.year, r.borough, r.zone_id, r.n_pickups, pc.cls AS pickup_class, r.n_complaints,
       cc.cls AS complaint_class
FROM rows_ r
JOIN pc ON pc.year = r.year AND pc.borough = r.borough AND pc.v = r.n_pickups
LEFT JOIN cc ON cc.year = r.year AND cc.borough = r.borough AND cc.v = r.n_complaints"""

PICKUPS_BY_COMPLAINT_LEVEL = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_PANEL_STEPS},
r AS (SELECT *, avg(n_complaints) OVER (PARTITION BY year) AS mean_c FROM panel
      WHERE n_complaints IS NOT NULL)
SELECT year, CASE WHEN n_complaints > mean_c THEN 'high' ELSE 'low' END AS level,
       count(*) AS n_zones, avg(n_pickups) AS mean_pickups FROM r GROUP BY 1, 2"""

# --- zone tables of 2014 -------------------------------------------------------------------

_ZONE_COUNTS = """
zc AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1),
zshare AS (SELECT zone_id, n_complaints, n_complaints / (SELECT count(*) FROM located_complaints) AS share FROM zc)
"""

TRIP_LENGTH_MIX = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_ZONE_COUNTS},
m AS (SELECT pickup_location_id AS zone_id, count(*) AS n_pickups,
             count(*) FILTER (WHERE trip_distance < 2.0) AS n_short,
             count(*) FILTER (WHERE trip_distance > 2.0) AS n_long
      FROM located_trips WHERE year = 2014 GROUP BY 1)
SELECT zone_id, n_pickups, n_short, n_long, n_complaints, 100.0 * n_short / n_pickups AS pct_short,
       100.0 * n_long / n_pickups AS pct_long, 100.0 * share AS pct_complaints
FROM m JOIN zshare USING (zone_id) WHERE n_short > 0 AND n_long > 0"""

SEVERITY_MIX = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS},
lv AS (SELECT zone_id, offense_level, count(*) AS n_level FROM located_complaints GROUP BY 1, 2),
tot AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1),
p AS (SELECT pickup_location_id AS zone_id, count(*) AS n_pickups FROM located_trips WHERE year = 2014 GROUP BY 1)
SELECT zone_id, offense_level, n_pickups, n_level, n_complaints, 100.0 * n_level / n_complaints AS pct_level
FROM lv JOIN tot USING (zone_id) JOIN p USING (zone_id)"""

HOLIDAY_TRIP_MIX = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_ZONE_COUNTS},
h AS (SELECT *, CAST(pickup_datetime AS DATE) IN ('2014-01-01', '2014-01-02', '2014-07-04', '2014-11-11',
        '2014-11-22', '2014-11-23', '2014-11-24', '2014-11-25', '2014-12-25', '2014-12-31') AS hol
      FROM located_trips WHERE year = 2014),
m AS (SELECT pickup_location_id AS zone_id, count(*) AS n_pickups,
             count(*) FILTER (WHERE hol AND trip_distance < 2.0) AS n_holiday_short,
             count(*) FILTER (WHERE hol AND trip_distance > 2.0) AS n_holiday_long
      FROM h GROUP BY 1)
SELECT zone_id, n_pickups, n_holiday_short, n_holiday_long,
       100.0 * n_holiday_short / n_pickups AS pct_holiday_short,
       100.0 * n_holiday_long / n_pickups AS pct_holiday_long, n_complaints, share AS complaint_share
FROM m JOIN zshare USING (zone_id) WHERE n_holiday_short > 0 AND n_holiday_long > 0"""

# --- weather links -------------------------------------------------------------------------

HOURLY_TRIP_FACTS = f"""WITH {TRIP_LINE_STEPS}, {WEATHER_STEPS}
SELECT t.year, t.month, date_trunc('hour', t.pickup_datetime) AS hour, t.pickup_location_id,
       t.station, t.payment_type, avg(t.total_amount) AS total_amount_hour,
       avg(t.passenger_count) AS passenger_count_hour, avg(t.trip_distance) AS trip_distance_hour,
       avg(w.liquid_precipitation_mm_one_hour) AS rain_hour, count(*) AS n_pickups_hour
FROM screened t LEFT JOIN (SELECT * FROM weather WHERE time >= TIMESTAMP '2009-01-01') w
  ON w.station = t.station AND w.time = date_trunc('hour', t.pickup_datetime)
WHERE t.year < 2017 GROUP BY ALL"""

TRIPS_WITH_WEATHER = f"""WITH {TRIP_LINE_STEPS}, {WEATHER_STEPS}
SELECT t.pickup_datetime, t.dropoff_datetime, t.trip_distance, t.total_amount, t.pickup_location_id,
       t.dropoff_location_id, t.station, w.liquid_precipitation_mm_one_hour
FROM located_trips t JOIN weather w ON w.station = t.station AND w.time = date_trunc('hour', t.pickup_datetime)
WHERE t.year = 2014"""

ATTACH_PRIOR_WEATHER = f"""WITH {TRIP_LINE_STEPS}, {WEATHER_STEPS},
j AS (SELECT t.pickup_datetime, t.pickup_location_id, t.station, t.total_amount, w.time,
             w.air_temp_celsius, w.liquid_precipitation_mm_one_hour
      FROM located_trips t ASOF LEFT JOIN weather w
        ON w.station = t.station AND w.time <= t.pickup_datetime),
ok AS (SELECT *, pickup_datetime - time <= INTERVAL 1 HOUR AS fresh FROM j)
SELECT pickup_datetime, pickup_location_id, station, total_amount,
       CASE WHEN fresh THEN time END AS reading_time,
       CASE WHEN fresh THEN air_temp_celsius END AS air_temp_celsius,
       CASE WHEN fresh THEN liquid_precipitation_mm_one_hour END AS liquid_precipitation_mm_one_hour
FROM ok"""

COMPLAINTS_WITH_WEATHER = f"""WITH {COMPLAINT_STEPS}, {WEATHER_STEPS}
SELECT c.complaint_id, c.start_datetime, c.zone_id, c.station, c.offense_level, w.air_temp_celsius,
       w.liquid_precipitation_mm_one_hour
FROM located_complaints c LEFT JOIN weather w ON w.station = c.station
  AND w.time = date_trunc('hour', c.start_datetime)"""

ZONE_HOUR_PANEL = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {WEATHER_STEPS},
p AS (SELECT pickup_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS hour, count(*) AS n
      FROM located_trips WHERE pickup_location_id IS NOT NULL
        AND year(pickup_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2),
c AS (SELECT zone_id, date_trunc('hour', start_datetime) AS hour, count(*) AS n
      FROM located_complaints WHERE zone_id IS NOT NULL AND year(start_datetime) BETWEEN 2009 AND 2016 GROUP BY 1, 2),
panel AS (SELECT coalesce(p.zone_id, c.zone_id) AS zone_id, coalesce(p.hour, c.hour) AS hour,
                 coalesce(p.n, 0) AS n_pickups, coalesce(c.n, 0) AS n_complaints
          FROM p FULL JOIN c ON p.zone_id = c.zone_id AND p.hour = c.hour),
st AS (SELECT zone_id, min(station) AS station FROM zone_station_map GROUP BY 1)
SELECT panel.zone_id, panel.hour, n_pickups, n_complaints, st.station, w.air_temp_celsius,
       w.liquid_precipitation_mm_one_hour
FROM panel LEFT JOIN st USING (zone_id) LEFT JOIN weather w ON w.station = st.station AND w.time = panel.hour"""

PICKUPS_BY_RAINY_DAY = f"""WITH {TRIP_LINE_STEPS}, {WEATHER_STEPS},
d AS (SELECT station, CAST(pickup_datetime AS DATE) AS date, count(*) AS n FROM located_trips
      WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT station, CAST(time AS DATE) AS date,
             sum(CAST(liquid_precipitation_mm_one_hour AS DECIMAL(20,1))) AS rain_mm
      FROM weather GROUP BY 1, 2)
SELECT d.station, r.rain_mm > 1.0 AS is_rainy, count(*) AS n_days, avg(d.n) AS mean_daily_pickups
FROM d LEFT JOIN r USING (station, date) GROUP BY 1, 2"""

STATION_COVERAGE = f"""WITH {WEATHER_STEPS}
SELECT station, CAST(year(time) AS INTEGER) AS year, count(*) AS n_hours FROM weather GROUP BY 1, 2"""

NORMALIZE_STATION_CATALOG = """
SELECT usaf, wban, replace(lower(station_name), ' ', '_') AS station_name, ctry AS country,
       st AS state, icao,
       CASE WHEN lat <> '' THEN TRY_CAST(lat AS DOUBLE) END AS lat,
       CASE WHEN lon <> '' THEN TRY_CAST(lon AS DOUBLE) END AS lon,
       CASE WHEN elev_m <> '' THEN TRY_CAST(elev_m AS DOUBLE) END AS elevation_meters,
       CASE WHEN regexp_full_match(begin_date, '[0-9]{8}') THEN CAST(try_strptime(begin_date, '%Y%m%d') AS DATE) END AS begin_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END AS end_date
FROM station_catalog"""

STATION_ACTIVE_YEARS = f"""
WITH n AS ({NORMALIZE_STATION_CATALOG})
SELECT usaf, wban, station_name, CAST(y AS INTEGER) AS year
FROM n, range(year(begin_date), year(end_date) + 1) r(y)
WHERE usaf IN ('725053', '725033', '725030', '744860') AND begin_date IS NOT NULL
  AND end_date IS NOT NULL AND end_date >= begin_date"""

# --- the complaint model -------------------------------------------------------------------

_MOMENTS = f"""
p AS (SELECT pickup_location_id AS zone_id, count(*) AS n_pickups FROM located_trips WHERE year = 2014 GROUP BY 1),
c AS (SELECT zone_id, count(*) AS n_complaints FROM located_complaints GROUP BY 1),
a AS (SELECT zone_id, CAST(n_pickups AS DOUBLE) AS x, CAST(n_complaints AS DOUBLE) AS y FROM p JOIN c USING (zone_id)),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx,
             stddev_pop(y) AS sy FROM a)
"""


def _line(lam: str) -> str:
    slope = f"CASE WHEN vx <> 0 AND sy <> 0 THEN cxy / (vx * (1 + {lam} / sy)) END"
    return f"{slope} AS slope, my - ({slope}) * mx AS intercept"


FIT_COMPLAINT_GLM = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_MOMENTS}
SELECT intercept, slope, n AS n_rows FROM (SELECT *, {_line('0.3')} FROM m)"""

GLM_REGULARIZATION_PATH = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_MOMENTS}
SELECT round(k / 10.0, 1) AS reg_param, intercept, slope
FROM (SELECT *, {_line('(k / 10.0)')} FROM m, range(1, 100) r(k))"""

GLM_RESIDUALS = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_MOMENTS},
f AS (SELECT *, {_line('0.3')} FROM m)
SELECT zone_id, y AS label, intercept + slope * x AS prediction, y - (intercept + slope * x) AS residual
FROM a, f"""

GLM_DIAGNOSTICS = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_MOMENTS},
f AS (SELECT *, {_line('0.3')} FROM m),
s AS (SELECT count(*) AS n, sum((y - (intercept + slope * x)) ^ 2) AS rss, sum((y - my) ^ 2) AS nd FROM a, f)
SELECT n AS n_rows, rss / (n - 2) AS dispersion, nd AS null_deviance, rss AS residual_deviance,
       n - 1 AS df_null, n - 2 AS df_residual, n * (ln(2 * pi() * rss / n) + 1) + 6 AS aic FROM s"""

# --- follow-up questions and profiles ------------------------------------------------------

_RAW_NAMES = ["CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT", "CMPLNT_TO_TM", "RPT_DT",
              "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD",
              "JURIS_DESC", "BORO_NM", "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC",
              "PARKS_NM", "HADEVELOPT", "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude"]

PROFILE_COMPLAINT_FIELDS = f"""WITH {COMPLAINT_STEPS},
kept AS (SELECT f FROM cstatus WHERE f[1] <> 'CMPLNT_NUM' AND len(f) >= 23),
names AS (SELECT unnest({_RAW_NAMES!r}) AS field, unnest(range(1, 24)) AS i),
long AS (
  SELECT n.field, k.f[n.i] AS value,
    CASE WHEN n.field IN ('CMPLNT_FR_DT', 'CMPLNT_TO_DT', 'RPT_DT') THEN 'date'
         WHEN n.field IN ('CMPLNT_FR_TM', 'CMPLNT_TO_TM') THEN 'time'
         WHEN n.field IN ('KY_CD', 'PD_CD', 'ADDR_PCT_CD', 'X_COORD_CD', 'Y_COORD_CD', 'Latitude', 'Longitude')
              THEN 'number' ELSE 'text' END AS kind
  FROM kept k, names n
),
typed AS (
  SELECT *,
    CASE WHEN kind = 'number' THEN {_DBL.format(x='value')} END AS num,
    CASE WHEN kind = 'date' THEN {_DATE.format(x='value')} END AS d,
    CASE WHEN kind = 'time' AND regexp_full_match(value, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          AND ((CAST(substr(value, 1, 2) AS INTEGER) <= 23 AND CAST(substr(value, 4, 2) AS INTEGER) <= 59
                AND CAST(substr(value, 7, 2) AS INTEGER) <= 59) OR value = '24:00:00')
         THEN CAST(substr(value, 1, 2) AS INTEGER) * 3600 + CAST(substr(value, 4, 2) AS INTEGER) * 60
              + CAST(substr(value, 7, 2) AS INTEGER) END AS secs
  FROM long
)
SELECT field, kind, count(*) FILTER (WHERE value = '') AS n_empty,
  count(DISTINCT value) FILTER (WHERE value <> '') AS n_distinct,
  min(num) AS min_number, max(num) AS max_number, min(d) AS min_date, max(d) AS max_date,
  CAST(min(secs) AS INTEGER) AS min_seconds, CAST(max(secs) AS INTEGER) AS max_seconds,
  CASE WHEN kind = 'text' AND count(DISTINCT value) FILTER (WHERE value <> '') <= 10
       THEN list_sort(list(DISTINCT value) FILTER (WHERE value <> '')) END AS value_set
FROM typed GROUP BY field, kind"""

DROPOFFS_AROUND_INCIDENTS = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS},
inc AS (SELECT DISTINCT complaint_id, zone_id, date_trunc('hour', start_datetime) AS start_hour
        FROM located_complaints WHERE offense_level = 'FELONY' AND start_datetime IS NOT NULL
          AND year(start_datetime) BETWEEN 2009 AND 2016),
drops AS (SELECT dropoff_location_id AS zone_id, dropoff_datetime AS t FROM located_trips
          WHERE dropoff_datetime IS NOT NULL AND dropoff_location_id IS NOT NULL),
w AS (SELECT i.complaint_id, i.zone_id, i.start_hour, count(d.t) AS n_dropoffs
      FROM inc i LEFT JOIN drops d ON d.zone_id = i.zone_id AND d.t >= i.start_hour
        AND d.t < i.start_hour + INTERVAL 3 HOUR
      GROUP BY ALL),
y AS (SELECT zone_id, year(t) AS yr, count(*) AS n_year FROM drops GROUP BY ALL),
b AS (SELECT w.*, coalesce(y.n_year, 0) / (24.0 * (CAST(make_date(year(w.start_hour) + 1, 1, 1) AS DATE)
                                           - CAST(make_date(year(w.start_hour), 1, 1) AS DATE))) AS baseline_per_hour
      FROM w LEFT JOIN y ON y.zone_id = w.zone_id AND y.yr = year(w.start_hour))
SELECT complaint_id, zone_id, start_hour, n_dropoffs, baseline_per_hour,
       CASE WHEN baseline_per_hour > 0 THEN n_dropoffs / (3 * baseline_per_hour) END AS ratio FROM b"""

_LEVELS = ["FELONY", "MISDEMEANOR", "VIOLATION"]


def _lagged_selects() -> str:
    parts = []
    for lv in _LEVELS:
        for lag in range(4):
            x = f"d_{lv}_{lag}"
            parts.append(
                f"SELECT '{lv}' AS offense_level, {lag} AS lag, "
                f"count(*) FILTER (WHERE {x} IS NOT NULL AND dp IS NOT NULL) AS n_pairs, "
                f"corr({x}, dp) FILTER (WHERE {x} IS NOT NULL AND dp IS NOT NULL) AS correlation FROM lagged")
    return " UNION ALL ".join(parts)


LAGGED_CHANGE_CORRELATION = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS},
p AS (SELECT pickup_location_id AS zone_id, date_trunc('month', pickup_datetime) AS m, count(*) AS pickups
      FROM located_trips WHERE year(pickup_datetime) BETWEEN 2009 AND 2016 AND pickup_location_id IS NOT NULL
      GROUP BY ALL),
c AS (SELECT zone_id, date_trunc('month', start_datetime) AS m,
             {", ".join(f"count(*) FILTER (WHERE offense_level = '{lv}') AS {lv}" for lv in _LEVELS)}
      FROM located_complaints WHERE year(start_datetime) BETWEEN 2009 AND 2016 AND zone_id IS NOT NULL
      GROUP BY ALL),
zones AS (SELECT zone_id FROM p UNION SELECT zone_id FROM c),
months AS (SELECT range AS m FROM range(TIMESTAMP '2009-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 MONTH)),
panel AS (SELECT z.zone_id, mo.m, coalesce(p.pickups, 0) AS pk,
                 {", ".join(f"coalesce(c.{lv}, 0) AS {lv}" for lv in _LEVELS)}
          FROM zones z CROSS JOIN months mo LEFT JOIN p ON p.zone_id = z.zone_id AND p.m = mo.m
          LEFT JOIN c ON c.zone_id = z.zone_id AND c.m = mo.m),
diffs AS (SELECT *, pk - lag(pk) OVER w AS dp,
                 {", ".join(f"{lv} - lag({lv}) OVER w AS d_{lv}" for lv in _LEVELS)}
          FROM panel WINDOW w AS (PARTITION BY zone_id ORDER BY m)),
lagged AS (SELECT *, {", ".join(f"lag(d_{lv}, {k}) OVER w AS d_{lv}_{k}" if k else f"d_{lv} AS d_{lv}_0"
                                for lv in _LEVELS for k in range(4))}
           FROM diffs WINDOW w AS (PARTITION BY zone_id ORDER BY m)),
r AS ({_lagged_selects()})
SELECT offense_level, CAST(lag AS INTEGER) AS lag, n_pairs,
       CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM r"""

TRANSIT_PROXIMITY = """
WITH ent AS (
  SELECT e.entrance_id,
         arg_min(g.zone_id, {'d': (e.lon - g.lon) * (e.lon - g.lon) + (e.lat - g.lat) * (e.lat - g.lat),
                             'o': g.ordinal}) AS zone_id
  FROM transit_entrances e CROSS JOIN zone_grid g
  WHERE e.lon IS NOT NULL AND e.lat IS NOT NULL AND NOT isnan(e.lon) AND NOT isnan(e.lat)
  GROUP BY e.entrance_id
),
cnt AS (SELECT zone_id, count(*) AS n FROM ent GROUP BY 1),
v AS (SELECT DISTINCT zone_id, p.x AS x, p.y AS y
      FROM (SELECT zone_id, unnest(flatten(rings)) AS p FROM zone_shapes)),
nb AS (SELECT DISTINCT a.zone_id, b.zone_id AS nid FROM v a JOIN v b
       ON a.x = b.x AND a.y = b.y AND a.zone_id <> b.zone_id),
served AS (SELECT DISTINCT nb.zone_id FROM nb JOIN cnt ON cnt.zone_id = nb.nid WHERE cnt.n > 0),
zones AS (SELECT DISTINCT zone_id FROM zone_shapes)
SELECT z.zone_id, coalesce(cnt.n, 0) AS n_entrances,
       CASE WHEN coalesce(cnt.n, 0) > 0 THEN 0 WHEN s.zone_id IS NOT NULL THEN 1 ELSE 2 END AS transit_class
FROM zones z LEFT JOIN cnt USING (zone_id) LEFT JOIN served s USING (zone_id)"""

PICKUPS_BY_TRANSIT_CLASS = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS}, {_PANEL_STEPS},
tp AS ({TRANSIT_PROXIMITY}),
r AS (SELECT *, avg(n_complaints) OVER (PARTITION BY year) AS mean_c FROM panel
      WHERE n_complaints IS NOT NULL)
SELECT year, tp.transit_class, CASE WHEN n_complaints > mean_c THEN 'high' ELSE 'low' END AS level,
       count(*) AS n_zones, avg(n_pickups) AS mean_pickups
FROM r JOIN tp USING (zone_id) GROUP BY 1, 2, 3"""

# --- zone geometry -------------------------------------------------------------------------


def _lcc_inverse_steps() -> str:
    """Inverse Lambert conformal conic of every zone vertex as a chain of expressions."""
    from citylink.operators.geometry import LCC_NY_LONG_ISLAND, _lcc_constants
    k = {key: f"CAST({value!r} AS DOUBLE)" for key, value in _lcc_constants(LCC_NY_LONG_ISLAND).items()}
    e = k["e"]
    half_e = f"({e} / 2)"
    steps = [f"""
verts AS (
  SELECT feature_id, zone_id, ri - 1 AS ring_index, vi - 1 AS vertex_index, ring[vi].x AS x, ring[vi].y AS y
  FROM (SELECT feature_id, zone_id, ring, ri, generate_subscripts(ring, 1) AS vi
        FROM (SELECT feature_id, zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri
              FROM zone_shapes))
),
proj0 AS (
  SELECT *, x * {k['unit']} - {k['fe']} AS dx, {k['rho0']} - (y * {k['unit']} - {k['fn']}) AS dy FROM verts
),
proj1 AS (
  SELECT *, atan2(dx, dy) AS theta, pow(sqrt(dx * dx + dy * dy) / ({k['a']} * {k['F']}), 1 / {k['n']}) AS t
  FROM proj0
),
phi0 AS (SELECT *, pi() / 2 - 2 * atan(t) AS phi FROM proj1)"""]
    for i in range(8):
        steps.append(f"""phi{i + 1} AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {half_e})) AS phi) FROM phi{i})""")
    steps.append(f"""lonlat AS (SELECT feature_id, zone_id, ring_index, vertex_index,
  degrees(theta / {k['n']} + {k['lon0']}) AS lon, degrees(phi) AS lat FROM phi8)""")
    return ",\n".join(steps)


GEOMETRY_STEPS = _lcc_inverse_steps()

REPROJECT_ZONE_SHAPES = f"""WITH {GEOMETRY_STEPS}
SELECT feature_id, zone_id, CAST(ring_index AS INTEGER) AS ring_index,
       CAST(vertex_index AS INTEGER) AS vertex_index, lon, lat FROM lonlat"""

ZONE_CENTROIDS = f"""WITH {GEOMETRY_STEPS},
edges AS (
  SELECT feature_id, zone_id, lon AS x0, lat AS y0,
         lead(lon) OVER w AS x1, lead(lat) OVER w AS y1
  FROM lonlat WINDOW w AS (PARTITION BY feature_id, ring_index ORDER BY vertex_index)
),
sums AS (
  SELECT feature_id, zone_id, sum(x0 * y1 - x1 * y0) AS s,
         sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS mx, sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS my
  FROM edges WHERE x1 IS NOT NULL GROUP BY 1, 2
)
SELECT feature_id, zone_id, mx / (3 * s) AS lon, my / (3 * s) AS lat FROM sums"""

ZONE_STATION_ASSIGNMENT = f"""WITH c AS ({ZONE_CENTROIDS})
SELECT feature_id, zone_id,
  (SELECT name FROM (VALUES ('Central Park', -73.965816, 40.782483, 0),
                            ('La Guardia', -73.874009, 40.776212, 1),
                            ('JFK', -73.779180, 40.640773, 2)) s(name, x, y, o)
   ORDER BY (x - c.lon) * (x - c.lon) + (y - c.lat) * (y - c.lat), o LIMIT 1) AS station
FROM c"""

# --- hourly least squares without intercept (3 x 3 normal equations, Cramer's rule) --------

_FACTS = f"""
facts AS (
  SELECT t.year, t.month, date_trunc('hour', t.pickup_datetime) AS hour, t.pickup_location_id,
         t.station, t.payment_type, avg(t.total_amount) AS a, avg(t.passenger_count) AS b,
         avg(t.trip_distance) AS c, count(*) AS y
  FROM screened t WHERE t.year < 2017 GROUP BY ALL
),
rows_ AS (SELECT * FROM facts WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL),
s AS (SELECT count(*) AS n, sum(a*a) AS aa, sum(a*b) AS ab, sum(a*c) AS ac, sum(b*b) AS bb,
             sum(b*c) AS bc, sum(c*c) AS cc, sum(a*y) AS ay, sum(b*y) AS by_, sum(c*y) AS cy FROM rows_),
det AS (SELECT *,
  aa*(bb*cc - bc*bc) - ab*(ab*cc - bc*ac) + ac*(ab*bc - bb*ac) AS d,
  ay*(bb*cc - bc*bc) - ab*(by_*cc - bc*cy) + ac*(by_*bc - bb*cy) AS d1,
  aa*(by_*cc - cy*bc) - ay*(ab*cc - bc*ac) + ac*(ab*cy - by_*ac) AS d2,
  aa*(bb*cy - bc*by_) - ab*(ab*cy - by_*ac) + ay*(ab*bc - bb*ac) AS d3 FROM s),
coef AS (SELECT n, d1 / d AS k1, d2 / d AS k2, d3 / d AS k3 FROM det)
"""

LINEAR_FIT_MSE = f"""WITH {TRIP_LINE_STEPS}, {_FACTS}
SELECT k1 AS coef_total_amount, k2 AS coef_passenger_count, k3 AS coef_trip_distance,
       avg((y - (k1 * a + k2 * b + k3 * c)) ^ 2) AS mse, any_value(n) AS n_rows
FROM rows_, coef GROUP BY k1, k2, k3"""


_KNOWN = f"""
decoded AS ({TRIP_CODE_DECODING}),
known AS (SELECT field, coalesce(raw, '') AS raw FROM decoded WHERE decoded IS NOT NULL)"""
_KNOWN_VALUE = "coalesce({x}, '') IN (SELECT raw FROM known WHERE field = '{f}')"
CHECK_TRIP_FILES = f"""WITH {TRIP_LINE_STEPS}, {_KNOWN},
judged AS (SELECT source_file, status,
  NOT {_KNOWN_VALUE.format(x=_P('vendor'), f='vendor')} AS vendor,
  NOT {_KNOWN_VALUE.format(x=_P('flag'), f='store_flag')} AND {_P('flag')} NOT IN ('', ' ', '*', '2') AS flag,
  NOT {_KNOWN_VALUE.format(x=_P('payment'), f='payment')} AS payment,
  {_TS.format(x=_P('pickup'))} IS NULL OR {_TS.format(x=_P('dropoff'))} IS NULL AS time,
  NOT regexp_full_match(trim({_P('passengers')}), '[+-]?[0-9]+') AS passengers FROM statused),
counted AS (SELECT source_file, count(*) FILTER (status IS NULL) AS n_lines, count(*) FILTER (status = 'width') AS n_wrong_width,
  count(*) FILTER (status IS NULL AND vendor) AS bad_vendor, count(*) FILTER (status IS NULL AND flag) AS bad_store_flag,
  count(*) FILTER (status IS NULL AND payment) AS bad_payment, count(*) FILTER (status IS NULL AND time) AS bad_time,
  count(*) FILTER (status IS NULL AND passengers) AS bad_passengers FROM judged GROUP BY source_file)
SELECT *, bad_vendor + bad_store_flag + bad_payment + bad_time + bad_passengers = 0 AS passes FROM counted"""

FLEET_PICKUPS_PER_ZONE_YEAR = f"""WITH yellow AS ({PICKUPS_PER_ZONE_YEAR}),
lines AS (SELECT regexp_extract(source_file, '(green|fhv)_tripdata_', 1) AS fleet,
    CAST(regexp_extract(source_file, '_tripdata_([0-9]{{4}})', 1) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, '_tripdata_[0-9]{{4}}-([0-9]{{2}})', 1) AS INTEGER) AS month,
    string_split(line, ',') AS f
  FROM trip_lines WHERE regexp_matches(source_file, '(green|fhv)_tripdata_[0-9]{{4}}-[0-9]{{2}}')),
places AS (SELECT fleet, year, fleet = 'green' AND year * 100 + month < 201607 AS located,
    TRY_CAST(trim(f[6]) AS DOUBLE) AS lon, TRY_CAST(trim(f[7]) AS DOUBLE) AS lat,
    CASE fleet WHEN 'fhv' THEN trim(f[3]) ELSE trim(f[6]) END AS given FROM lines WHERE year BETWEEN 2009 AND 2016),
positions AS (SELECT DISTINCT lon, lat FROM places WHERE located AND lon > -74.3 AND lon < -73.0 AND lat > 40 AND lat < 41),
nearest AS (SELECT lon, lat, arg_min(zone_id, ((x - lon) * (x - lon) + (y - lat) * (y - lat), ordinal)) AS zone_id
  FROM positions CROSS JOIN (SELECT lon AS x, lat AS y, zone_id, ordinal FROM zone_grid) GROUP BY ALL),
other AS (SELECT fleet, year, n.zone_id FROM places p JOIN nearest n ON p.lon = n.lon AND p.lat = n.lat WHERE located
  UNION ALL SELECT fleet, year, {_INT.format(x='given')} FROM places
  WHERE NOT located AND {_INT.format(x='given')} IN (SELECT zone_id FROM zone_grid)),
parts AS (SELECT year, zone_id, n_pickups AS y, 0 AS g, 0 AS h FROM yellow
  UNION ALL SELECT year, zone_id, 0, CAST(fleet = 'green' AS INTEGER), CAST(fleet = 'fhv' AS INTEGER) FROM other)
SELECT year, zone_id, sum(y) AS n_yellow, sum(g) AS n_green, sum(h) AS n_fhv, sum(y) / sum(y + g + h) AS yellow_share
FROM parts GROUP BY ALL"""

TAXI_LINKED_COMPLAINTS = f"""WITH {TRIP_LINE_STEPS}, {COMPLAINT_STEPS},
c AS (SELECT year(start_datetime) AS year, zone_id, count(*) AS n FROM located_complaints GROUP BY ALL)
SELECT t.year, t.dropoff_location_id AS zone_id, count(*) AS n_arrivals, count(DISTINCT t.pickup_location_id) AS n_origins,
  coalesce(any_value(own.n), 0) AS n_complaints, sum(coalesce(far.n, 0)) / count(*) AS linked_complaints
FROM located_trips t LEFT JOIN c own ON own.year = t.year AND own.zone_id = t.dropoff_location_id
LEFT JOIN c far ON far.year = t.year AND far.zone_id = t.pickup_location_id
WHERE t.year BETWEEN 2009 AND 2016 AND t.pickup_location_id <> t.dropoff_location_id GROUP BY ALL"""
