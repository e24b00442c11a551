-- uses: plans/star_row_counts
SELECT * FROM star_row_counts
