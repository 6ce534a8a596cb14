"""Reference SQL (DuckDB dialect) of the mobility jobs.

Each query reads views named after the input tables.  They restate the
definitions plainly — whole-device windows, exact medians — as an independent
check of the Spark plans, which compute the same results without one task per
device.
"""

from __future__ import annotations

# Indexed pings: cell id of the native hex grid at resolution 8 and zone-less time.
INDEXED_PINGS = """
WITH raw AS (
  SELECT device_id, lat, lon, "timestamp" AS epoch_s,
         6371.0072 * radians(lon) / 0.5327 AS x,
         6371.0072 * sin(radians(lat)) / 0.5327 AS y
  FROM pings),
axial AS (SELECT *, x / sqrt(3.0) - y / 3.0 AS q, 2.0 * y / 3.0 AS r FROM raw),
rounded AS (
  SELECT *, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs
  FROM axial),
cube AS (SELECT *, abs(rq - q) AS dq, abs(rr - r) AS dr, abs(rs - s) AS ds FROM rounded),
indexed AS (
  SELECT device_id, lat, lon, epoch_s,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(epoch_s) AS ts,
         CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
                   OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN NULL
              ELSE '8:' || CAST(CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END
                                     AS BIGINT) AS VARCHAR)
                   || ':' || CAST(CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds
                                            THEN -rq - rs ELSE rr END AS BIGINT) AS VARCHAR)
         END AS hex_id
  FROM cube)"""

# Kept pings of whole trajectories and the dwell of each visit.
VISITS = INDEXED_PINGS + """,
pts AS (SELECT device_id, hex_id, ts, epoch_s FROM indexed
        WHERE device_id IS NOT NULL AND hex_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, lag(hex_id) OVER (PARTITION BY device_id ORDER BY epoch_s, hex_id) AS prev,
         max(epoch_s) OVER (PARTITION BY device_id) AS last_s
  FROM pts),
kept AS (SELECT device_id, hex_id, ts, epoch_s FROM marked
         WHERE prev IS NULL OR hex_id <> prev OR epoch_s = last_s),
nexted AS (
  SELECT *, lead(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s, hex_id) AS next_s
  FROM kept),
dwells AS (SELECT device_id, hex_id, ts AS entered, next_s - epoch_s AS dwell_s
           FROM nexted WHERE next_s IS NOT NULL),
visitors AS (
  SELECT hex_id, count(*) AS devices_count
  FROM (SELECT DISTINCT hex_id, device_id FROM indexed WHERE hex_id IS NOT NULL) d
  GROUP BY hex_id),
medians AS (SELECT hex_id, median(CAST(dwell_s AS DOUBLE)) AS duration_s
            FROM dwells GROUP BY hex_id),
profile AS (SELECT v.hex_id, v.devices_count, m.duration_s
            FROM visitors v LEFT JOIN medians m USING (hex_id))"""

CELL_INDEX = INDEXED_PINGS + """
SELECT device_id, lat, lon, epoch_s AS "timestamp", hex_id FROM indexed"""

PING_PREPARATION = INDEXED_PINGS + """
SELECT device_id, lat, lon, ts AS "timestamp", hex_id FROM indexed"""

VISIT_COMPACTION = VISITS + """
SELECT device_id, hex_id, ts AS "timestamp" FROM kept"""

DWELL_TIMES = VISITS + """
SELECT device_id, hex_id, entered, CAST(dwell_s AS BIGINT) AS dwell_s FROM dwells"""

CELL_VISITORS = VISITS + """
SELECT hex_id, CAST(devices_count AS BIGINT) AS devices_count FROM visitors"""

CELL_MEDIAN_DWELL = VISITS + """
SELECT hex_id, duration_s FROM medians"""

CELL_MOBILITY_PROFILE = VISITS + """
SELECT hex_id, CAST(devices_count AS BIGINT) AS devices_count, duration_s FROM profile"""

DISTINCT_CELLS = INDEXED_PINGS + """
SELECT hex_id, CAST(count(*) AS BIGINT) AS pings FROM indexed
WHERE hex_id IS NOT NULL GROUP BY hex_id"""

LABELLED_CELLS = """,
cells AS (
  SELECT hex_id, bool_or(train) AS train FROM (
    SELECT hex_id, TRUE AS train FROM train_cells
    UNION ALL SELECT hex_id, FALSE AS train FROM test_cells) c
  WHERE hex_id IS NOT NULL GROUP BY hex_id)"""

PINGS_IN_LABELLED_CELLS = INDEXED_PINGS + LABELLED_CELLS + """
SELECT i.device_id, i.lat, i.lon, i.ts AS "timestamp", i.hex_id, c.train
FROM indexed i JOIN cells c ON i.hex_id = c.hex_id"""

LABELLED_CELL_MOBILITY = VISITS + LABELLED_CELLS + """
SELECT c.hex_id, c.train, CAST(p.devices_count AS BIGINT) AS devices_count, p.duration_s
FROM cells c LEFT JOIN profile p ON c.hex_id = p.hex_id"""

DEVICE_TRAJECTORY_SUMMARY = VISITS + """,
base AS (SELECT device_id, count(*) AS pings, count(DISTINCT hex_id) AS cells,
                min(ts) AS first_seen, max(ts) AS last_seen FROM pts GROUP BY device_id),
v AS (SELECT device_id, count(*) AS visits FROM kept GROUP BY device_id),
d AS (SELECT device_id, sum(dwell_s) AS dwell_s FROM dwells GROUP BY device_id)
SELECT b.device_id, CAST(b.pings AS BIGINT) AS pings, CAST(coalesce(v.visits, 0) AS BIGINT) AS visits,
       CAST(b.cells AS BIGINT) AS cells, b.first_seen, b.last_seen,
       CAST(coalesce(d.dwell_s, 0) AS BIGINT) AS dwell_s
FROM base b LEFT JOIN v USING (device_id) LEFT JOIN d USING (device_id)"""

CELL_PROFILE_BY_DAY = VISITS + """,
seen AS (
  SELECT hex_id, day, count(*) AS devices_count
  FROM (SELECT DISTINCT hex_id, CAST(ts AS DATE) AS day, device_id FROM indexed
        WHERE hex_id IS NOT NULL AND ts IS NOT NULL) d
  GROUP BY hex_id, day),
stays AS (SELECT hex_id, CAST(entered AS DATE) AS day, median(CAST(dwell_s AS DOUBLE)) AS duration_s
          FROM dwells GROUP BY ALL)
SELECT hex_id, day, CAST(devices_count AS BIGINT) AS devices_count, duration_s
FROM seen LEFT JOIN stays USING (hex_id, day)"""

CELL_RESIDENTS = VISITS + """,
spans AS (SELECT device_id, hex_id, epoch(entered) AS a, epoch(entered) + dwell_s AS b FROM dwells),
nights AS (
  SELECT device_id, hex_id, greatest(0, least(b, day * 86400 + 39600)
                                        - greatest(a, day * 86400 + 10800)) AS night_s
  FROM (SELECT *, unnest(generate_series(CAST(floor(a / 86400) AS BIGINT),
                                         CAST(floor(b / 86400) AS BIGINT))) AS day FROM spans) s),
ranked AS (
  SELECT device_id, hex_id,
         row_number() OVER (PARTITION BY device_id ORDER BY sum(night_s) DESC, hex_id) AS place
  FROM nights GROUP BY device_id, hex_id HAVING sum(night_s) > 0),
homes AS (SELECT hex_id, count(*) AS residents FROM ranked WHERE place = 1 GROUP BY hex_id),
seen AS (SELECT hex_id, count(DISTINCT device_id) AS devices FROM indexed
         WHERE hex_id IS NOT NULL GROUP BY hex_id)
SELECT hex_id, CAST(coalesce(residents, 0) AS BIGINT) AS residents,
       CAST(devices - coalesce(residents, 0) AS BIGINT) AS visitors
FROM seen LEFT JOIN homes USING (hex_id)"""

ORIGIN_DESTINATION_FLOWS = VISITS + """,
moves AS (
  SELECT device_id, prev AS from_hex, hex_id AS to_hex,
         epoch_s - lag(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s, hex_id) AS travel_s
  FROM marked)
SELECT from_hex, to_hex, count(*) AS trips, count(DISTINCT device_id) AS devices_count,
       median(CAST(travel_s AS DOUBLE)) AS median_travel_s
FROM moves WHERE from_hex <> to_hex GROUP BY from_hex, to_hex"""

SURROUNDING_MOBILITY = VISITS + """,
listed AS (
  SELECT hex_id, CAST(split_part(hex_id, ':', 2) AS BIGINT) AS q,
         CAST(split_part(hex_id, ':', 3) AS BIGINT) AS r
  FROM (SELECT hex_id FROM train_cells UNION SELECT hex_id FROM test_cells) c
  WHERE hex_id IS NOT NULL),
visited AS (
  SELECT hex_id AS seen, CAST(split_part(hex_id, ':', 2) AS BIGINT) AS vq,
         CAST(split_part(hex_id, ':', 3) AS BIGINT) AS vr
  FROM (SELECT DISTINCT hex_id FROM indexed WHERE hex_id IS NOT NULL) v),
near AS (SELECT hex_id, seen FROM listed JOIN visited
         ON greatest(abs(q - vq), abs(r - vr), abs(q + r - vq - vr)) <= 5),
counts AS (
  SELECT near.hex_id, count(DISTINCT seen) AS visited_cells,
         count(DISTINCT device_id) + max(CAST(device_id IS NULL AS INT)) AS devices_count
  FROM near JOIN indexed ON indexed.hex_id = seen GROUP BY near.hex_id),
stays AS (SELECT near.hex_id, median(CAST(dwell_s AS DOUBLE)) AS duration_s
          FROM near JOIN dwells ON dwells.hex_id = seen GROUP BY near.hex_id)
SELECT hex_id, coalesce(visited_cells, 0) AS visited_cells,
       coalesce(devices_count, 0) AS devices_count, duration_s
FROM listed LEFT JOIN counts USING (hex_id) LEFT JOIN stays USING (hex_id)"""

PING_QUALITY_REPORT = """
WITH g AS (
  SELECT device_id, lat, lon, "timestamp", count(*) AS n
  FROM pings GROUP BY ALL),
t AS (
  SELECT sum(n) AS total,
         sum(n) - count(*) AS repeated_row,
         sum(CASE WHEN device_id IS NULL THEN n ELSE 0 END) AS null_device,
         sum(CASE WHEN lat IS NULL OR lon IS NULL THEN n ELSE 0 END) AS null_coordinates,
         sum(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
                   AND (isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90
                        OR lon < -180 OR lon > 180) THEN n ELSE 0 END) AS invalid_coordinates,
         sum(CASE WHEN lat = 0 AND lon = 0 THEN n ELSE 0 END) AS zero_coordinates,
         sum(CASE WHEN "timestamp" IS NULL THEN n ELSE 0 END) AS null_timestamp
  FROM g)
SELECT 'total' AS defect, CAST(total AS BIGINT) AS "rows" FROM t
UNION ALL SELECT 'null_device', CAST(null_device AS BIGINT) FROM t
UNION ALL SELECT 'null_coordinates', CAST(null_coordinates AS BIGINT) FROM t
UNION ALL SELECT 'invalid_coordinates', CAST(invalid_coordinates AS BIGINT) FROM t
UNION ALL SELECT 'zero_coordinates', CAST(zero_coordinates AS BIGINT) FROM t
UNION ALL SELECT 'null_timestamp', CAST(null_timestamp AS BIGINT) FROM t
UNION ALL SELECT 'repeated_row', CAST(repeated_row AS BIGINT) FROM t"""

QUERIES = {
    "cell_index": CELL_INDEX,
    "ping_preparation": PING_PREPARATION,
    "visit_compaction": VISIT_COMPACTION,
    "dwell_times": DWELL_TIMES,
    "cell_visitors": CELL_VISITORS,
    "cell_median_dwell": CELL_MEDIAN_DWELL,
    "cell_mobility_profile": CELL_MOBILITY_PROFILE,
    "cell_profile_by_day": CELL_PROFILE_BY_DAY,
    "cell_residents": CELL_RESIDENTS,
    "origin_destination_flows": ORIGIN_DESTINATION_FLOWS,
    "surrounding_mobility": SURROUNDING_MOBILITY,
    "cell_profile_resumable_write": CELL_MOBILITY_PROFILE,
    "distinct_cells": DISTINCT_CELLS,
    "pings_in_labelled_cells": PINGS_IN_LABELLED_CELLS,
    "labelled_cell_mobility": LABELLED_CELL_MOBILITY,
    "device_trajectory_summary": DEVICE_TRAJECTORY_SUMMARY,
    "ping_quality_report": PING_QUALITY_REPORT,
}
