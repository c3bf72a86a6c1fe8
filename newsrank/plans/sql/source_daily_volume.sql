WITH r AS (
  SELECT left(DATE, 8) AS day, SourceCommonName, AllNames,
         list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: NOT contains(x, 'Category')) AS names
  FROM gkg
)
SELECT day, SourceCommonName, count(*) AS articles, count(AllNames) AS with_names,
       CAST(coalesce(sum(len(names)), 0) AS BIGINT) AS mentions
FROM r GROUP BY day, SourceCommonName
