-- The ten bodies that paid most.
SELECT (row_number() OVER (ORDER BY total_pago DESC NULLS LAST, orgao))::INTEGER AS ranking, *,
       'R$ ' || translate(format('{:,.2f}', total_pago), ',.', '.,') AS total_pago_formatado,
       total_pago / 1e6 AS total_pago_mi
FROM gold_payments_by_body
QUALIFY ranking <= 10
