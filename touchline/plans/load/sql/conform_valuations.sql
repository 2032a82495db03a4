-- uses: valuations_by_squad
SELECT * EXCLUDE squad_no FROM valuations_by_squad
