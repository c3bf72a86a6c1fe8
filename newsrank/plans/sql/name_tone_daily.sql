WITH r AS (
  SELECT left(DATE, 8) AS day, TRY_CAST(split_part(V2Tone, ',', 1) AS DOUBLE) AS tone,
         list_distinct(list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: NOT contains(x, 'Category'))) AS names
  FROM gkg WHERE AllNames IS NOT NULL
)
SELECT day, name, count(*) AS articles, avg(tone) AS avg_tone FROM (SELECT day, tone, unnest(names) AS name FROM r) GROUP BY day, name
