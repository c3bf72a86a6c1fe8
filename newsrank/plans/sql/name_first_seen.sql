WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL), c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name), v AS (SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM c WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL)
SELECT name, min(day) AS first_day, max(day) AS last_day, count(*) AS days, CAST(sum(count) AS BIGINT) AS mentions FROM v GROUP BY name
