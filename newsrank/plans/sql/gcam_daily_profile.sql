WITH r AS (SELECT row_number() OVER () AS rid, left(DATE, 8) AS day, list_filter(string_split(GCAM, ','), lambda x: regexp_matches(x, '^[^:]+:-?[0-9]{1,9}(\.[0-9]+)?$')) AS pieces FROM gkg),
w AS (SELECT *, CAST(split_part(list_filter(pieces, lambda x: starts_with(x, 'wc:'))[1], ':', 2) AS DOUBLE) AS words FROM r),
d AS (SELECT day, sum(words) AS day_words FROM w WHERE words > 0 GROUP BY day),
p AS (SELECT rid, day, split_part(piece, ':', 1) AS code, CAST(split_part(piece, ':', 2) AS DOUBLE) AS value FROM (SELECT rid, day, unnest(pieces) AS piece FROM w WHERE words > 0)),
c AS (SELECT day, code, count(DISTINCT rid) AS articles, sum(value) AS total, avg(value) AS mean FROM p WHERE left(code, 1) IN ('c', 'v') GROUP BY day, code)
SELECT c.day, code, articles, CASE WHEN left(code, 1) = 'c' THEN total / day_words ELSE mean END AS level FROM c JOIN d ON c.day IS NOT DISTINCT FROM d.day
