-- Each trip's display values.
SELECT id_viagem, valor_total,
       'R$ ' || translate(format('{:,.2f}', valor_total), ',.', '.,') AS valor_total_formatado,
       valor_total / 1e6 AS valor_total_mi,
       duracao_dias || ' dias' AS rotulo
FROM silver_trips
