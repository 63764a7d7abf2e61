-- Number and sum of payments per superior body of the trip, ignoring case and accents.
SELECT min(nome_orgao_superior) AS orgao, count(*) AS qtd_pagamentos, sum(valor)::DECIMAL(20, 2) AS total_pago
FROM silver_payments JOIN silver_trips USING (id_viagem)
GROUP BY lower(strip_accents(nome_orgao_superior))
