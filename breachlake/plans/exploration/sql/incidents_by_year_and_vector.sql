-- uses: silver_incidents
SELECT
    ano_incidente,
    count(*) FILTER (attack_vector_primary = 'apt') AS apt,
    count(*) FILTER (attack_vector_primary = 'backdoor') AS backdoor,
    count(*) FILTER (attack_vector_primary = 'data_breach') AS data_breach,
    count(*) FILTER (attack_vector_primary = 'ddos') AS ddos,
    count(*) FILTER (attack_vector_primary = 'malware') AS malware,
    count(*) FILTER (attack_vector_primary = 'phishing') AS phishing,
    count(*) FILTER (attack_vector_primary = 'ransomware') AS ransomware,
    count(*) FILTER (attack_vector_primary = 'supply_chain') AS supply_chain,
    count(*) FILTER (attack_vector_primary = 'trojan') AS trojan,
    count(*) - apt - backdoor - data_breach - ddos - malware - phishing - ransomware - supply_chain - trojan
        AS other_vectors,
    count(*) AS total
FROM silver_incidents
WHERE ano_incidente IS NOT NULL AND attack_vector_primary IS NOT NULL
GROUP BY ano_incidente
