-- The trip that lasted longest.
SELECT id_viagem, nome_orgao_superior, nome_viajante, destinos, data_inicio, data_fim, duracao_dias,
       valor_diarias, valor_passagens, valor_outros_gastos, valor_devolucao, valor_total
FROM silver_trips
QUALIFY row_number() OVER (ORDER BY duracao_dias DESC NULLS LAST, id_viagem) = 1
