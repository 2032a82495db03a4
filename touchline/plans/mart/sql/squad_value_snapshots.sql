-- uses: dated_valuations
-- Every player's standing valuation in every month, compared with that of the month before.
WITH standing AS (
    SELECT player_id, (date_trunc('month', day) + to_months(later::INT))::DATE AS month, current_club_id AS club_id,
        coalesce(market_value_in_eur, 0) AS worth
    FROM dated_valuations, range(12) AS offsets(later)
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, month ORDER BY day DESC, row_order DESC) = 1
),
carried AS (
    SELECT player_id, (month + INTERVAL 1 MONTH)::DATE AS month, club_id, worth AS earlier FROM standing
)
SELECT club_id, last_day(month) AS month_end, name AS club_name, count(worth) AS squad_size,
    coalesce(sum(worth), 0)::BIGINT AS total_eur,
    coalesce(sum(worth) FILTER (earlier IS NULL), 0)::BIGINT AS arrivals_eur,
    coalesce(sum(earlier) FILTER (worth IS NULL), 0)::BIGINT AS departures_eur,
    coalesce(sum(worth - earlier), 0)::BIGINT AS revaluation_eur
FROM standing FULL JOIN carried USING (player_id, month, club_id) LEFT JOIN clubs USING (club_id)
WHERE club_id IS NOT NULL AND month <= (SELECT max(day) FROM dated_valuations)
GROUP BY club_id, month, name
