-- The trips without cost, payments and tickets.
SELECT id_viagem, t.nome_orgao_superior, situacao, data_fim, t.duracao_dias, leg_count
FROM silver_trips AS t JOIN trip_fact_table USING (id_viagem)
WHERE t.valor_total = 0 AND qtd_pagamentos = 0 AND ticket_count = 0
