-- Every cell of the four raw tables.
SELECT 'raw_viagem' AS table_name, * FROM raw_viagem UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_pagamento', * FROM raw_pagamento UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_passagem', * FROM raw_passagem UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_trecho', * FROM raw_trecho UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
