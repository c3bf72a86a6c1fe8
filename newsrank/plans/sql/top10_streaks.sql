WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL), c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name), t AS (SELECT CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d, name FROM (SELECT day, name, rank() OVER (PARTITION BY day ORDER BY count DESC) AS rank FROM c QUALIFY rank <= 10) WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
g AS (SELECT name, d, d - CAST(row_number() OVER (PARTITION BY name ORDER BY d) AS INTEGER) AS grp FROM t),
runs AS (SELECT name, grp, count(*) AS len, min(d) AS start FROM g GROUP BY name, grp)
SELECT name, CAST(len AS INTEGER) AS longest_days, strftime(start, '%Y%m%d') AS streak_start FROM runs
QUALIFY row_number() OVER (PARTITION BY name ORDER BY len DESC, start) = 1
