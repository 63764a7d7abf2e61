-- The faultless payments of the extract, without their generated key.
SELECT * EXCLUDE (id_lancamento, lancado_em, paying_body, fault)
FROM screened_payments
WHERE id_lancamento IS NULL AND fault IS NULL
