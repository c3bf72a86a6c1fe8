WITH g AS (SELECT DISTINCT * FROM gkg),
m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM g WHERE AllNames IS NOT NULL),
c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name)
SELECT day, name, count, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
