SELECT SourceCommonName, count(*) AS articles FROM gkg
WHERE SourceCommonName IS NOT NULL AND lower(SourceCommonName) NOT IN (SELECT SourceCommonName FROM sources)
GROUP BY SourceCommonName
