WITH p AS (SELECT left(DATE, 8) AS day, unnest(string_split(V2Organizations, ';')) AS piece FROM gkg),
c AS (SELECT day, regexp_replace(piece, ',[0-9]+$', '') AS organization, count(*) AS count FROM p WHERE piece <> '' GROUP BY ALL)
SELECT day, organization, count, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
