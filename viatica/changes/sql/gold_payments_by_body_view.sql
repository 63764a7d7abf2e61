-- The bodies ranked by their early and late payments together.
SELECT (row_number() OVER (ORDER BY total_pago DESC NULLS LAST, orgao))::INTEGER AS ranking,
       orgao, qtd_pagamentos, total_pago,
       'R$ ' || translate(format('{:,.2f}', total_pago), ',.', '.,') AS total_pago_formatado
FROM gold_incremental_refresh
