-- uses: column_profile
SELECT dataset, column_name, nulls, round_even(10000 * nulls / num_rows, 0) / 100 AS null_pct
FROM column_profile
WHERE nulls > 0
