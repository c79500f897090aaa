-- uses: silver_master
SELECT
    name AS column_name,
    num_rows - value AS nulls,
    round_even(10000 * (num_rows - value) / num_rows, 0) / 100 AS null_pct,
    value < num_rows / 2 AS high_missing
FROM (UNPIVOT (SELECT count(*) AS num_rows, count(COLUMNS(*)) FROM silver_master) ON COLUMNS(* EXCLUDE num_rows))
WHERE value < num_rows
