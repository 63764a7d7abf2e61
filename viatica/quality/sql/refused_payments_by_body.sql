-- The refused payments of each paying body and reason, with the amounts that can be read.
SELECT paying_body,
       fault[1] AS reason,
       count(*) AS qtd_pagamentos,
       count(valor) AS with_amount,
       coalesce(sum(valor), 0)::DECIMAL(20, 2) AS amount
FROM screened_payments
WHERE id_lancamento IS NULL AND fault IS NOT NULL
GROUP BY paying_body, reason
