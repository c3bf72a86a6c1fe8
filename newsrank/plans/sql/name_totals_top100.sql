WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY name)
SELECT name, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 100
