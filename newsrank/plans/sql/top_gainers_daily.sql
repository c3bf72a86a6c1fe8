WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL), c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name), v AS (SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM c WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
g AS (SELECT v.day, v.name, v.count, CAST(coalesce(p.count, 0) AS BIGINT) AS previous,
             CAST(v.count - coalesce(p.count, 0) AS BIGINT) AS gain
      FROM v LEFT JOIN v p ON p.name = v.name AND p.d = v.d - 1)
SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY gain DESC) AS INTEGER) AS rank FROM g QUALIFY rank <= 10
