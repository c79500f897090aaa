-- uses: delay_and_downtime
SELECT * FROM delay_and_downtime WHERE downtime_hours > 400
