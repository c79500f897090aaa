-- uses: fenced_measures
SELECT
    measure,
    attack_vector_primary,
    (row_number() OVER (PARTITION BY measure ORDER BY median DESC, attack_vector_primary))::INT AS place,
    count(*) AS n,
    q1,
    median,
    q3,
    least(min(x) FILTER (x >= lower_fence), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outliers
FROM fenced_measures
GROUP BY measure, attack_vector_primary, q1, median, q3
