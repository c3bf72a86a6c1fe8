WITH r AS (
  SELECT row_number() OVER () AS rid, left(DATE, 8) AS day, AllNames,
         list_filter(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';'), lambda x: NOT contains(x, 'Category')) AS names
  FROM gkg
),
d AS (
  SELECT day, count(*) AS articles, count(AllNames) AS with_names,
         CAST(coalesce(sum(len(names)), 0) AS BIGINT) AS mentions,
         CAST(max(coalesce(len(names), 0)) AS BIGINT) AS max_mentions
  FROM r GROUP BY day
),
n AS (SELECT day, count(DISTINCT name) AS distinct_names FROM (SELECT day, unnest(names) AS name FROM r) GROUP BY day)
SELECT d.day, articles, with_names, mentions, coalesce(distinct_names, 0) AS distinct_names, max_mentions
FROM d LEFT JOIN n ON d.day IS NOT DISTINCT FROM n.day
