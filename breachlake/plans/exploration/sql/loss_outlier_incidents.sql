-- uses: fenced_measures
SELECT
    incident_id,
    attack_vector_primary,
    x AS direct_loss_usd,
    lower_fence,
    upper_fence,
    if(x < lower_fence, 'low', 'high') AS side
FROM fenced_measures
WHERE measure = 'direct_loss_usd' AND x NOT BETWEEN lower_fence AND upper_fence
