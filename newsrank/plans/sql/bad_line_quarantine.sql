WITH f AS (SELECT * FROM gkg_segments QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY segment)), s AS (SELECT segment, line_no, v, string_split(v, chr(9)) AS f FROM (SELECT segment, line_no, regexp_replace(value, '\r$', '') AS v FROM f))
SELECT segment, line_no, v AS value, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN v = '' THEN 'blank' ELSE 'field_count' END AS reason
FROM s WHERE v = '' OR len(f) <> 27
