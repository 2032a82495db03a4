-- uses: filled_statistics
SELECT * FROM filled_statistics WHERE born IS NOT NULL
