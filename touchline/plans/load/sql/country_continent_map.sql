-- uses: statistics_rows
SELECT country, any_value(winner) AS continent, count(*) AS evidence_rows,
    count(*) FILTER (seen = winner) AS agreeing_rows, count(DISTINCT seen)::INT AS continent_count
FROM (
    SELECT country, continent AS seen,
        first_value(continent) OVER (PARTITION BY country ORDER BY table_no DESC, row_order DESC) AS winner
    FROM statistics_rows
    WHERE country IS NOT NULL AND continent IS NOT NULL
)
GROUP BY country
