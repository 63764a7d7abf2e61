-- Equal payments made more than once for one trip.
SELECT id_viagem, tipo_pagamento, nome_ug_pagadora, valor,
       count(*) AS qtd_pagamentos,
       (sum(valor) - valor)::DECIMAL(20, 2) AS excess
FROM silver_payments
WHERE valor > 0
GROUP BY id_viagem, tipo_pagamento, nome_ug_pagadora, valor
HAVING count(*) > 1
