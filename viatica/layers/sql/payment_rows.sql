-- The raw payments and the distinct postings, which are converted alike. Raw payments have no id_lancamento.
SELECT * FROM raw_pagamento
UNION ALL BY NAME
SELECT DISTINCT * FROM lancamentos_pagamento
