-- The payment types ranked by their mean amount, in integer arithmetic.
WITH totals AS (
    SELECT min(tipo_pagamento) AS tipo, (sum(valor) * 1000000)::HUGEINT AS micros, count(valor) AS n, count(*) AS qtd
    FROM silver_payments
    GROUP BY lower(strip_accents(tipo_pagamento))
), means AS (
    SELECT tipo, ((2 * micros + n) // nullif(2 * n, 0) * 0.000001)::DECIMAL(14, 6) AS valor_medio, qtd FROM totals
)
SELECT (row_number() OVER (ORDER BY valor_medio DESC NULLS LAST, tipo))::INTEGER AS ranking, *,
       'R$ ' || translate(format('{:,.2f}', round_even(valor_medio, 2)), ',.', '.,') AS valor_medio_formatado
FROM means
