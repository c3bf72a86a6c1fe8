WITH r AS (SELECT row_number() OVER () AS rid, left(DATE, 8) AS day, list_distinct(list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: x <> '' AND NOT contains(x, 'Category'))) AS names FROM gkg WHERE AllNames IS NOT NULL),
n AS (SELECT rid, day, unnest(names) AS name FROM r),
p AS (SELECT a.day, a.name AS name_a, b.name AS name_b FROM n a JOIN n b ON a.rid = b.rid AND a.name < b.name),
c AS (SELECT day, name_a, name_b, count(*) AS count FROM p GROUP BY day, name_a, name_b)
SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
