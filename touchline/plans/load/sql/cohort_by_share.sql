-- uses: completeness_scores
SELECT player, season, null_score, (row_number() OVER (ORDER BY null_score, player, season))::INT AS cohort_rank
FROM completeness_scores
QUALIFY cohort_rank <= ceil(count(*) OVER () / 2)
