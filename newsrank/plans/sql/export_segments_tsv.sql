SELECT split_part(GKGRECORDID, '-', 1) || '.gkg.csv' AS segment, concat_ws(chr(9), coalesce(GKGRECORDID, ''), coalesce(DATE, ''), coalesce(CAST(SourceCollectionIdentifier AS VARCHAR), ''), coalesce(SourceCommonName, ''), coalesce(DocumentIdentifier, ''), coalesce(Counts, ''), coalesce(V2Counts, ''), coalesce(Themes, ''), coalesce(V2Themes, ''), coalesce(Locations, ''), coalesce(V2Locations, ''), coalesce(Persons, ''), coalesce(V2Persons, ''), coalesce(Organizations, ''), coalesce(V2Organizations, ''), coalesce(V2Tone, ''), coalesce(Dates, ''), coalesce(GCAM, ''), coalesce(SharingImage, ''), coalesce(RelatedImages, ''), coalesce(SocialImageEmbeds, ''), coalesce(SocialVideoEmbeds, ''), coalesce(Quotations, ''), coalesce(AllNames, ''), coalesce(Amounts, ''), coalesce(TranslationInfo, ''), coalesce(Extras, '')) AS value FROM gkg
