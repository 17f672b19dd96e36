SELECT * FROM star_counts
