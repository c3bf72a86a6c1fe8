WITH b AS (SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(Themes, ';'), lambda t: t <> '')) AS items FROM gkg),
t AS (SELECT rid, unnest(items) AS t FROM b),
n AS (SELECT count(DISTINCT rid) AS n FROM t),
s AS (SELECT t AS antecedent, count(*) AS given FROM t GROUP BY t),
p AS (SELECT x.t || ';' || y.t AS antecedent, count(*) AS given FROM t x JOIN t y ON x.rid = y.rid AND x.t < y.t GROUP BY ALL),
r AS (SELECT x.t AS antecedent, y.t AS consequent, count(*) AS support FROM t x JOIN t y ON x.rid = y.rid AND x.t <> y.t GROUP BY ALL
      UNION ALL SELECT x.t || ';' || y.t, z.t, count(*) FROM t x JOIN t y ON x.rid = y.rid AND x.t < y.t JOIN t z ON x.rid = z.rid AND z.t <> x.t AND z.t <> y.t GROUP BY ALL)
SELECT r.antecedent, consequent, support, support / g.given AS confidence, (support / g.given) / (a.given / n) AS lift
FROM r JOIN (FROM s UNION ALL FROM p) g ON g.antecedent = r.antecedent JOIN s a ON a.antecedent = r.consequent, n
WHERE support >= 10 AND support >= n / 100
