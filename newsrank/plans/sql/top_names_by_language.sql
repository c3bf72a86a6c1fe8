WITH m AS (
  SELECT CASE WHEN contains(coalesce(TranslationInfo, ''), 'srclc:')
              THEN regexp_extract(TranslationInfo, 'srclc:([^;]*)', 1) ELSE 'eng' END AS language,
         left(DATE, 8) AS day, unnest(string_split(regexp_replace(AllNames, ',[0-9]+', '', 'g'), ';')) AS name
  FROM gkg WHERE AllNames IS NOT NULL),
c AS (SELECT language, day, name, count(*) AS count FROM m WHERE NOT contains(name, 'Category') GROUP BY language, day, name)
SELECT language, day, name, count, CAST(rank() OVER (PARTITION BY language, day ORDER BY count DESC) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
