-- Early and late payments per superior body, computed in one go.
SELECT min(nome_orgao_superior) AS orgao,
       count(*) AS qtd_pagamentos,
       sum(valor)::DECIMAL(20, 2) AS total_pago,
       count(id_lancamento) AS late_payments,
       max(lancado_em) AS last_posted_at
FROM screened_payments JOIN silver_trips USING (id_viagem)
WHERE fault IS NULL
GROUP BY lower(strip_accents(nome_orgao_superior))
