WITH r AS (
  SELECT left(DATE, 8) AS day, TRY_CAST(split_part(V2Tone, ',', 1) AS DOUBLE) AS tone,
         list_distinct(list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: NOT contains(x, 'Category'))) AS names
  FROM gkg WHERE AllNames IS NOT NULL),
t AS (SELECT day, name, avg(tone) AS avg_tone FROM (SELECT day, tone, unnest(names) AS name FROM r) GROUP BY day, name),
v AS (SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM t
      WHERE avg_tone IS NOT NULL AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
s AS (SELECT v.day, v.name, v.avg_tone, p.avg_tone AS previous_tone, v.avg_tone - p.avg_tone AS shift
      FROM v JOIN v p ON p.name = v.name AND p.d = v.d - 1)
SELECT day, name, avg_tone, previous_tone, shift, CAST(rank() OVER (PARTITION BY day ORDER BY abs(shift) DESC) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
