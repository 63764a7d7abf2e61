-- The three longest trips with a positive net cost.
SELECT (row_number() OVER (ORDER BY duracao_dias DESC NULLS LAST, id_viagem))::INTEGER AS ranking,
       id_viagem, duracao_dias, valor_total, valor_total_formatado, rotulo
FROM silver_trips JOIN format_trip_costs USING (id_viagem, valor_total)
WHERE valor_total > 0
QUALIFY ranking <= 3
