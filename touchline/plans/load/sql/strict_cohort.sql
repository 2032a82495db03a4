-- uses: completeness_scores, select_cohort
SELECT player, season, s.null_score, (row_number() OVER best)::INT AS cohort_rank,
    d.player IS NOT NULL AS in_default_cohort
FROM completeness_scores s LEFT JOIN select_cohort d USING (player, season)
WHERE table_count = 8
WINDOW best AS (ORDER BY s.null_score, player, season)
QUALIFY row_number() OVER best <= 8000
