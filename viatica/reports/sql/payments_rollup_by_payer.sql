-- Payments in total and by body, agency and unit.
SELECT (3 - grouping(cod_orgao_superior) - grouping(nome_orgao_pagador) - grouping(nome_ug_pagadora))::INTEGER AS depth,
       cod_orgao_superior, nome_orgao_pagador, nome_ug_pagadora,
       count(*) AS qtd_pagamentos,
       count(DISTINCT id_viagem) AS qtd_viagens,
       coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_pago
FROM silver_payments JOIN silver_trips USING (id_viagem)
GROUP BY ROLLUP (cod_orgao_superior, nome_orgao_pagador, nome_ug_pagadora)
