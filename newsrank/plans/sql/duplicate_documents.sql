SELECT DocumentIdentifier, count(DISTINCT GKGRECORDID) AS ids, min(GKGRECORDID) AS first_id
FROM gkg WHERE DocumentIdentifier IS NOT NULL GROUP BY DocumentIdentifier HAVING count(DISTINCT GKGRECORDID) >= 2
