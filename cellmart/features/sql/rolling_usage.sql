SELECT * FROM ${trailing_usage_means} WHERE gb_1m IS NOT NULL
