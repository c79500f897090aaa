-- uses: source_cells
SELECT
    dataset,
    column_name,
    column_type,
    count(*) AS num_rows,
    count(*) - count(text) AS nulls,
    count(DISTINCT text) AS distinct_values,
    if(column_type = 'string', arg_min(text, row_no), NULL) AS example
FROM source_cells
GROUP BY dataset, column_name, column_type
