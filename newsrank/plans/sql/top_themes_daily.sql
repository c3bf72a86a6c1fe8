WITH p AS (SELECT left(DATE, 8) AS day, unnest(string_split(Themes, ';')) AS theme FROM gkg),
c AS (SELECT day, theme, count(*) AS count FROM p WHERE theme <> '' GROUP BY day, theme)
SELECT day, theme, count, CAST(rank() OVER (PARTITION BY day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
