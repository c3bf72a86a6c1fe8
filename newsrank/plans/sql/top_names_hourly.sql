WITH m AS (SELECT left(DATE, 10) AS hour, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT hour, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY hour, name)
SELECT hour, name, count, CAST(rank() OVER (PARTITION BY hour ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
