WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name)
SELECT day, name, count, row_number() OVER (ORDER BY count DESC, day ASC NULLS LAST, name ASC) AS pos FROM c
