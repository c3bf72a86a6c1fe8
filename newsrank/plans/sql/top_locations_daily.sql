WITH p AS (SELECT left(DATE, 8) AS day, unnest(string_split(Locations, ';')) AS piece FROM gkg),
f AS (SELECT day, string_split(piece, '#') AS f FROM p WHERE piece <> ''),
c AS (SELECT day, f[2] AS location, f[3] AS country, count(*) AS count FROM f WHERE len(f) >= 3 GROUP BY ALL)
SELECT day, location, country, count, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
