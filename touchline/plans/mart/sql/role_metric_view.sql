-- uses: own_metrics
SELECT * EXCLUDE (market_value_in_eur, own, own_names) FROM own_metrics
