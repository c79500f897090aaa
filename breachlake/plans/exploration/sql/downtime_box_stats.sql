-- uses: vector_boxes
SELECT * EXCLUDE (measure) FROM vector_boxes WHERE measure = 'downtime_hours'
