WITH r AS (SELECT s.country AS source_country, TRY_CAST(split_part(V2Tone, ',', 1) AS DOUBLE) AS tone,
         list_distinct(list_filter(list_transform(list_filter(string_split(Locations, ';'), lambda p: len(string_split(p, '#')) >= 3), lambda p: split_part(p, '#', 3)), lambda c: c <> '')) AS covered
  FROM gkg JOIN sources s ON s.SourceCommonName = lower(gkg.SourceCommonName) WHERE s.country IS NOT NULL),
b AS (SELECT source_country, count(*) AS base FROM r WHERE len(covered) > 0 GROUP BY source_country),
c AS (SELECT source_country, covered_country, count(*) AS articles, avg(tone) AS avg_tone FROM (SELECT source_country, tone, unnest(covered) AS covered_country FROM r) GROUP BY ALL)
SELECT source_country, covered_country, articles, articles / base AS share, avg_tone FROM c JOIN b USING (source_country)
