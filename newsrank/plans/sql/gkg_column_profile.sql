SELECT 'GKGRECORDID' AS column_name, count(*) AS n_rows, count(*) - count(GKGRECORDID) AS nulls, count_if(GKGRECORDID = '') AS empties, count(DISTINCT GKGRECORDID) AS distinct_values FROM gkg
UNION ALL
SELECT 'DATE' AS column_name, count(*) AS n_rows, count(*) - count(DATE) AS nulls, count_if(DATE = '') AS empties, count(DISTINCT DATE) AS distinct_values FROM gkg
UNION ALL
SELECT 'SourceCollectionIdentifier' AS column_name, count(*) AS n_rows, count(*) - count(SourceCollectionIdentifier) AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT SourceCollectionIdentifier) AS distinct_values FROM gkg
UNION ALL
SELECT 'SourceCommonName' AS column_name, count(*) AS n_rows, count(*) - count(SourceCommonName) AS nulls, count_if(SourceCommonName = '') AS empties, count(DISTINCT SourceCommonName) AS distinct_values FROM gkg
UNION ALL
SELECT 'DocumentIdentifier' AS column_name, count(*) AS n_rows, count(*) - count(DocumentIdentifier) AS nulls, count_if(DocumentIdentifier = '') AS empties, count(DISTINCT DocumentIdentifier) AS distinct_values FROM gkg
UNION ALL
SELECT 'Counts' AS column_name, count(*) AS n_rows, count(*) - count(Counts) AS nulls, count_if(Counts = '') AS empties, count(DISTINCT Counts) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Counts' AS column_name, count(*) AS n_rows, count(*) - count(V2Counts) AS nulls, count_if(V2Counts = '') AS empties, count(DISTINCT V2Counts) AS distinct_values FROM gkg
UNION ALL
SELECT 'Themes' AS column_name, count(*) AS n_rows, count(*) - count(Themes) AS nulls, count_if(Themes = '') AS empties, count(DISTINCT Themes) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Themes' AS column_name, count(*) AS n_rows, count(*) - count(V2Themes) AS nulls, count_if(V2Themes = '') AS empties, count(DISTINCT V2Themes) AS distinct_values FROM gkg
UNION ALL
SELECT 'Locations' AS column_name, count(*) AS n_rows, count(*) - count(Locations) AS nulls, count_if(Locations = '') AS empties, count(DISTINCT Locations) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Locations' AS column_name, count(*) AS n_rows, count(*) - count(V2Locations) AS nulls, count_if(V2Locations = '') AS empties, count(DISTINCT V2Locations) AS distinct_values FROM gkg
UNION ALL
SELECT 'Persons' AS column_name, count(*) AS n_rows, count(*) - count(Persons) AS nulls, count_if(Persons = '') AS empties, count(DISTINCT Persons) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Persons' AS column_name, count(*) AS n_rows, count(*) - count(V2Persons) AS nulls, count_if(V2Persons = '') AS empties, count(DISTINCT V2Persons) AS distinct_values FROM gkg
UNION ALL
SELECT 'Organizations' AS column_name, count(*) AS n_rows, count(*) - count(Organizations) AS nulls, count_if(Organizations = '') AS empties, count(DISTINCT Organizations) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Organizations' AS column_name, count(*) AS n_rows, count(*) - count(V2Organizations) AS nulls, count_if(V2Organizations = '') AS empties, count(DISTINCT V2Organizations) AS distinct_values FROM gkg
UNION ALL
SELECT 'V2Tone' AS column_name, count(*) AS n_rows, count(*) - count(V2Tone) AS nulls, count_if(V2Tone = '') AS empties, count(DISTINCT V2Tone) AS distinct_values FROM gkg
UNION ALL
SELECT 'Dates' AS column_name, count(*) AS n_rows, count(*) - count(Dates) AS nulls, count_if(Dates = '') AS empties, count(DISTINCT Dates) AS distinct_values FROM gkg
UNION ALL
SELECT 'GCAM' AS column_name, count(*) AS n_rows, count(*) - count(GCAM) AS nulls, count_if(GCAM = '') AS empties, count(DISTINCT GCAM) AS distinct_values FROM gkg
UNION ALL
SELECT 'SharingImage' AS column_name, count(*) AS n_rows, count(*) - count(SharingImage) AS nulls, count_if(SharingImage = '') AS empties, count(DISTINCT SharingImage) AS distinct_values FROM gkg
UNION ALL
SELECT 'RelatedImages' AS column_name, count(*) AS n_rows, count(*) - count(RelatedImages) AS nulls, count_if(RelatedImages = '') AS empties, count(DISTINCT RelatedImages) AS distinct_values FROM gkg
UNION ALL
SELECT 'SocialImageEmbeds' AS column_name, count(*) AS n_rows, count(*) - count(SocialImageEmbeds) AS nulls, count_if(SocialImageEmbeds = '') AS empties, count(DISTINCT SocialImageEmbeds) AS distinct_values FROM gkg
UNION ALL
SELECT 'SocialVideoEmbeds' AS column_name, count(*) AS n_rows, count(*) - count(SocialVideoEmbeds) AS nulls, count_if(SocialVideoEmbeds = '') AS empties, count(DISTINCT SocialVideoEmbeds) AS distinct_values FROM gkg
UNION ALL
SELECT 'Quotations' AS column_name, count(*) AS n_rows, count(*) - count(Quotations) AS nulls, count_if(Quotations = '') AS empties, count(DISTINCT Quotations) AS distinct_values FROM gkg
UNION ALL
SELECT 'AllNames' AS column_name, count(*) AS n_rows, count(*) - count(AllNames) AS nulls, count_if(AllNames = '') AS empties, count(DISTINCT AllNames) AS distinct_values FROM gkg
UNION ALL
SELECT 'Amounts' AS column_name, count(*) AS n_rows, count(*) - count(Amounts) AS nulls, count_if(Amounts = '') AS empties, count(DISTINCT Amounts) AS distinct_values FROM gkg
UNION ALL
SELECT 'TranslationInfo' AS column_name, count(*) AS n_rows, count(*) - count(TranslationInfo) AS nulls, count_if(TranslationInfo = '') AS empties, count(DISTINCT TranslationInfo) AS distinct_values FROM gkg
UNION ALL
SELECT 'Extras' AS column_name, count(*) AS n_rows, count(*) - count(Extras) AS nulls, count_if(Extras = '') AS empties, count(DISTINCT Extras) AS distinct_values FROM gkg
