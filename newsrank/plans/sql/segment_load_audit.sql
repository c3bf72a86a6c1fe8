WITH f AS (SELECT * FROM gkg_segments QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY segment)), s AS (SELECT segment, line_no, v, string_split(v, chr(9)) AS f FROM (SELECT segment, line_no, regexp_replace(value, '\r$', '') AS v FROM f)),
d AS (SELECT segment, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
      FROM gkg_segments GROUP BY segment),
l AS (SELECT segment, count(*) AS lines, count_if(len(f) = 27 AND v <> '') AS accepted,
             count_if(NOT (len(f) = 27 AND v <> '')) AS rejected, count(*) - count(DISTINCT v) AS repeated_lines
      FROM s GROUP BY segment)
SELECT d.segment, deliveries, first_arrival, last_arrival,
       (epoch_us(first_arrival) - epoch_us(try_strptime(left(d.segment, 14), '%Y%m%d%H%M%S'))) / 1000000.0 AS lag_seconds,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(repeated_lines, 0) AS BIGINT) AS repeated_lines
FROM d LEFT JOIN l ON d.segment = l.segment
