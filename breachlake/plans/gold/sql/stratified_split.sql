-- uses: labelled_incidents
SELECT
    incident_id,
    flag_alto_impacto,
    if(
        row_number() OVER (PARTITION BY flag_alto_impacto ORDER BY md5(coalesce(incident_id, '') || ':42'), row_no)
            <= round(0.2 * count(*) OVER (PARTITION BY flag_alto_impacto)),
        'test',
        'train'
    ) AS split
FROM labelled_incidents
