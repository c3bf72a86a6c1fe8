WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name),
t AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY count DESC) AS rank FROM c QUALIFY rank <= 10)
SELECT day, count(*) AS n_rows, min(count) AS tenth_count FROM t GROUP BY day HAVING count(*) > 10
