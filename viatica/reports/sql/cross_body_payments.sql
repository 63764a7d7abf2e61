-- What each body paid for other bodies' trips.
SELECT paying_body, cod_orgao_superior AS trip_body,
       count(*) AS qtd_pagamentos,
       count(DISTINCT id_viagem) AS qtd_viagens,
       coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_pago
FROM screened_payments JOIN silver_trips USING (id_viagem)
WHERE id_lancamento IS NULL AND fault IS NULL AND paying_body <> cod_orgao_superior
GROUP BY paying_body, cod_orgao_superior
