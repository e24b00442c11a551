-- uses: loads/extend_time_dimension
SELECT * EXCLUDE (added_by) FROM extend_time_dimension
