SELECT * EXCLUDE (documents_merged) FROM staging_after
