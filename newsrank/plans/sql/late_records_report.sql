WITH r AS (SELECT GKGRECORDID, DATE, split_part(GKGRECORDID, '-', 1) AS batch FROM gkg),
p AS (SELECT *,
        CASE WHEN regexp_full_match(DATE, '[0-9]{14}') THEN try_strptime(DATE, '%Y%m%d%H%M%S') END AS d,
        CASE WHEN regexp_full_match(batch, '[0-9]{14}') THEN try_strptime(batch, '%Y%m%d%H%M%S') END AS b
      FROM r)
SELECT DISTINCT GKGRECORDID, DATE, batch, CAST(floor((epoch(b) - epoch(d)) / 60) AS BIGINT) AS late_minutes
FROM p WHERE d IS NOT NULL AND b IS NOT NULL AND d < b
