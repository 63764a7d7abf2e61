-- The transport modes ranked by their number of legs.
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(meio_transporte)))::INTEGER AS ranking,
       min(meio_transporte) AS meio,
       count(*) AS qtd_trechos
FROM silver_legs
WHERE meio_transporte IS NOT NULL
GROUP BY lower(strip_accents(meio_transporte))
