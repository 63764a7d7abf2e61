-- The columns of the four raw tables with their declared lengths, which are listed in file order.
WITH tables (table_name, names, limits) AS (
    VALUES ('raw_viagem', (SELECT list(column_name) FROM (DESCRIBE raw_viagem)),
            [20, 20, 50, 5, 4000, 20, 255, 20, 255, 30, 255, 255, 255, 255, 10, 10, 4000, 4000, 30, 30, 30, 30]),
           ('raw_pagamento', (SELECT list(column_name) FROM (DESCRIBE raw_pagamento)),
            [20, 20, 20, 255, 20, 255, 20, 255, 50, 30]),
           ('raw_passagem', (SELECT list(column_name) FROM (DESCRIBE raw_passagem)),
            [20, 20, 50, 60, 40, 80, 60, 40, 80, 60, 40, 80, 60, 40, 80, 30, 30, 10, 10]),
           ('raw_trecho', (SELECT list(column_name) FROM (DESCRIBE raw_trecho)),
            [20, 20, 10, 10, 60, 40, 80, 10, 60, 40, 80, 50, 30, 10])
)
SELECT table_name, unnest(names) AS column_name, unnest(limits) AS declared_length FROM tables
