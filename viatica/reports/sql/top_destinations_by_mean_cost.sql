-- The three destination texts of 30 trips or more with the highest mean cost, in integer arithmetic.
WITH totals AS (
    SELECT min(destinos) AS destino, (sum(valor_total) * 1000000)::HUGEINT AS micros, count(*) AS n
    FROM silver_trips
    WHERE destinos IS NOT NULL
    GROUP BY lower(strip_accents(destinos))
), means AS (
    SELECT destino,
           ((2 * micros + sign(micros) * n) // (2 * n) * 0.000001)::DECIMAL(16, 6) AS custo_medio,
           n AS qtd_viagens
    FROM totals
    WHERE n >= 30
)
SELECT (row_number() OVER (ORDER BY custo_medio DESC, destino))::INTEGER AS ranking, *,
       'R$ ' || translate(format('{:,.2f}', round_even(custo_medio, 2)), ',.', '.,') AS custo_medio_formatado
FROM means
QUALIFY ranking <= 3
