WITH m AS (SELECT left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
w AS (SELECT CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(date_trunc('week', try_strptime(day, '%Y%m%d')) AS DATE) END AS week_start, name
      FROM m WHERE NOT contains(name, 'Category')),
c AS (SELECT week_start, name, count(*) AS count FROM w GROUP BY week_start, name)
SELECT week_start, name, count, CAST(rank() OVER (PARTITION BY week_start ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
