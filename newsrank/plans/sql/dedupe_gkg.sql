SELECT DISTINCT * FROM gkg
