WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL), c AS (SELECT day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY day, name), v AS (SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM c WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
days AS (SELECT DISTINCT d FROM v),
s AS (SELECT days.d AS target, v.name, CAST(sum(v.count) AS BIGINT) AS week_sum
      FROM days JOIN v ON v.d BETWEEN days.d - 6 AND days.d GROUP BY days.d, v.name)
SELECT strftime(target, '%Y%m%d') AS day, name, week_sum,
       CAST(rank() OVER (PARTITION BY target ORDER BY week_sum DESC) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
