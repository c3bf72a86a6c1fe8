WITH p AS (SELECT GKGRECORDID, string_split(AllNames, ';') AS parts FROM gkg WHERE AllNames IS NOT NULL),
e AS (SELECT GKGRECORDID, CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos, unnest(parts) AS entry FROM p)
SELECT GKGRECORDID, pos, entry,
       CASE WHEN regexp_matches(entry, '(?s)^(.*),([0-9]+)$') THEN regexp_extract(entry, '(?s)^(.*),([0-9]+)$', 1) ELSE entry END AS name,
       CASE WHEN regexp_matches(entry, '(?s)^(.*),([0-9]+)$') THEN TRY_CAST(regexp_extract(entry, '(?s)^(.*),([0-9]+)$', 2) AS BIGINT) END AS char_offset
FROM e
