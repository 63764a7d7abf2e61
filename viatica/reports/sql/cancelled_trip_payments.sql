-- The cancelled trips for which more was paid than refunded.
SELECT id_viagem,
       t.nome_orgao_superior,
       qtd_pagamentos,
       total_pago,
       valor_devolucao,
       (total_pago - coalesce(valor_devolucao, 0))::DECIMAL(22, 2) AS unrefunded
FROM silver_trips AS t JOIN trip_fact_table USING (id_viagem)
WHERE lower(strip_accents(situacao)) = 'cancelada' AND total_pago > 0 AND unrefunded > 0
