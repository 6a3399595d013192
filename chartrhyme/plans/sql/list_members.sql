SELECT DISTINCT list_id, symb FROM watchlists WHERE symb IS NOT NULL
