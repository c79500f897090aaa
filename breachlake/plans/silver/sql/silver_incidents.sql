-- uses: labelled_incidents
SELECT * EXCLUDE (row_no) FROM labelled_incidents
