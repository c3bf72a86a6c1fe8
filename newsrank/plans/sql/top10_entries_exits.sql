WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL), c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name), t AS (SELECT CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d, name FROM (SELECT day, name, rank() OVER (PARTITION BY day ORDER BY count DESC) AS rank FROM c QUALIFY rank <= 10) WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
days AS (SELECT DISTINCT d FROM t)
SELECT strftime(c.d, '%Y%m%d') AS day, c.name, 'entered' AS change FROM t c
WHERE c.d - 1 IN (SELECT d FROM days)
  AND NOT EXISTS (SELECT 1 FROM t p WHERE p.d = c.d - 1 AND p.name = c.name)
UNION ALL
SELECT strftime(p.d + 1, '%Y%m%d') AS day, p.name, 'left' AS change FROM t p
WHERE p.d + 1 IN (SELECT d FROM days)
  AND NOT EXISTS (SELECT 1 FROM t c WHERE c.d = p.d + 1 AND c.name = p.name)
