WITH m AS (SELECT left(DATE, 6) AS month, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT month, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY month, name)
SELECT month, name, count, CAST(rank() OVER (PARTITION BY month ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
