-- The faultless postings, each once.
SELECT * EXCLUDE (paying_body, fault) FROM screened_payments WHERE id_lancamento IS NOT NULL AND fault IS NULL
