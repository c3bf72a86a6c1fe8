WITH p AS (SELECT left(DATE, 8) AS day, string_split(unnest(string_split(Counts, ';')), '#') AS f FROM (SELECT DISTINCT * FROM gkg))
SELECT day, f[1] AS event_type, f[6] AS country, count(*) AS reports, CAST(sum(CAST(f[2] AS BIGINT)) AS BIGINT) AS total, max(CAST(f[2] AS BIGINT)) AS largest
FROM p WHERE len(f) >= 6 AND regexp_matches(f[2], '^[0-9]{1,9}$') GROUP BY ALL
