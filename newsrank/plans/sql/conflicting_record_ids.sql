WITH v AS (SELECT *, count(*) AS n FROM gkg GROUP BY ALL)
SELECT GKGRECORDID, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS versions FROM v GROUP BY GKGRECORDID HAVING sum(n) > 1
