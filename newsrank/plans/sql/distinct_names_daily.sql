WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL)
SELECT day, count(DISTINCT name) AS names, count(*) AS mentions FROM m WHERE NOT contains(name, 'Category') GROUP BY day
