WITH m AS (SELECT lower(SourceCommonName) AS src, left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name FROM gkg WHERE AllNames IS NOT NULL),
j AS (SELECT s.country, m.day, m.name FROM m LEFT JOIN sources s ON s.SourceCommonName = m.src WHERE NOT contains(m.name, 'Category')),
c AS (SELECT country, day, name, count(*) AS count FROM j GROUP BY country, day, name)
SELECT country, day, name, count, CAST(rank() OVER (PARTITION BY country, day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
