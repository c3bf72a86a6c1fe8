WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
top AS (SELECT name FROM m WHERE NOT contains(name, 'Category') AND name <> '' GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
r AS (SELECT row_number() OVER () AS rid, left(DATE, 8) AS day, list_distinct(list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: x <> '' AND NOT contains(x, 'Category'))) AS names FROM gkg WHERE AllNames IS NOT NULL),
o AS (SELECT unnest(list_filter(r.names, lambda x: x <> top.name)) AS name FROM r, top WHERE list_contains(r.names, top.name)),
c AS (SELECT name, count(*) AS count FROM o GROUP BY name)
SELECT name, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
