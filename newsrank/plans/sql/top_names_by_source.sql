WITH m AS (SELECT SourceCommonName, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT SourceCommonName, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY SourceCommonName, name)
SELECT SourceCommonName, name, count, CAST(rank() OVER (PARTITION BY SourceCommonName ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
