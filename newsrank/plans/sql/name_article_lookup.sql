WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
top AS (SELECT name FROM m WHERE NOT contains(name, 'Category') AND name <> '' GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
r AS (
  SELECT left(DATE, 8) AS day,
         list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: NOT contains(x, 'Category')) AS names
  FROM gkg WHERE AllNames IS NOT NULL
)
SELECT day, count(*) AS articles FROM r, top WHERE list_contains(names, top.name) GROUP BY day
