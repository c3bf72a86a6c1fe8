WITH m AS (SELECT SourceCommonName, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT SourceCommonName, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY SourceCommonName, name),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY SourceCommonName ORDER BY count DESC, name) <= 10),
s AS (SELECT SourceCommonName, CAST(sum(count) AS BIGINT) AS mentions FROM c GROUP BY SourceCommonName),
u AS (SELECT SourceCommonName, CAST(sum(count) AS BIGINT) AS top_mentions FROM t GROUP BY SourceCommonName)
SELECT s.SourceCommonName, mentions, top_mentions, top_mentions / mentions AS top_share
FROM s JOIN u ON s.SourceCommonName IS NOT DISTINCT FROM u.SourceCommonName
