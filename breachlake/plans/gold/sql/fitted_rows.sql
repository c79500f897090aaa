-- The modelling rows, each with the train statistics by column and the train categories' places by indicator name.
-- uses: modelling_rows, train_statistics, train_categories
SELECT
    *,
    (SELECT map(list(column_name), list(train_statistics)) FROM train_statistics) AS fit,
    (SELECT map(list(column_name || '_' || category), list(place)) FROM train_categories) AS places
FROM modelling_rows
