WITH q AS (SELECT row_number() OVER () AS rid, GKGRECORDID, string_split(V2Persons, ';') AS persons, unnest(string_split(regexp_replace(Quotations, '^"', ''), '#')) AS piece FROM gkg),
f AS (SELECT row_number() OVER () AS qid, GKGRECORDID, persons, CAST(split_part(piece, '|', 1) AS BIGINT) AS quote_offset, split_part(piece, '|', 3) AS verb, regexp_extract(piece, '^[^|]*\|[^|]*\|[^|]*\|(.*)$', 1, 's') AS quote
      FROM q WHERE regexp_matches(piece, '^[0-9]{1,9}\|[^|]*\|[^|]*\|')),
p AS (SELECT qid, quote_offset, regexp_extract(person, '^(.+),([0-9]{1,9})$', 1, 's') AS name, CAST(regexp_extract(person, '^(.+),([0-9]{1,9})$', 2, 's') AS BIGINT) AS place
      FROM (SELECT qid, quote_offset, unnest(persons) AS person FROM f) WHERE regexp_matches(person, '^(.+),([0-9]{1,9})$', 's')),
n AS (SELECT qid, name, abs(place - quote_offset) AS distance FROM p QUALIFY row_number() OVER (PARTITION BY qid ORDER BY abs(place - quote_offset), place, name) = 1)
SELECT GKGRECORDID, quote_offset, verb, quote, n.name AS speaker, n.distance FROM f LEFT JOIN n USING (qid)
