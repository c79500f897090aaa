-- uses: missingness_by_column, column_profile
SELECT
    dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY nulls DESC, column_name))::INT AS place,
    column_name,
    nulls,
    null_pct,
    nulls > num_rows / 2 AS high_missing
FROM missingness_by_column JOIN column_profile USING (dataset, column_name, nulls)
QUALIFY place <= 8
