WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
f AS (SELECT * FROM m WHERE NOT contains(name, 'Category'))
SELECT 'day_name' AS grouping_level, day, name, count(*) AS count FROM f GROUP BY day, name
UNION ALL
SELECT 'name', NULL, name, count(*) FROM f GROUP BY name
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM f
