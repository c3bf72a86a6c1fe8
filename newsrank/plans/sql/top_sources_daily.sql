WITH c AS (SELECT left(DATE, 8) AS day, SourceCommonName, count(*) AS articles FROM gkg WHERE SourceCommonName IS NOT NULL GROUP BY ALL)
SELECT day, SourceCommonName, articles, CAST(rank() OVER (PARTITION BY day ORDER BY articles DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
