-- uses: gold_features
SELECT * EXCLUDE (update_id) FROM gold_features WHERE split IS NOT NULL
