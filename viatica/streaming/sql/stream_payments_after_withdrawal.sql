-- The postings made within 168 hours after a withdrawal of their trip.
SELECT DISTINCT id_revisao, id_lancamento, id_viagem, publicado_em, lancado_em, parsed AS valor
FROM revisoes_viagem
JOIN lancamentos_pagamento AS p USING (id_viagem)
LEFT JOIN money_texts ON raw_text = p.valor
WHERE operacao = 'D' AND trim(id_viagem, ' ') <> ''
  AND lancado_em BETWEEN publicado_em AND publicado_em + INTERVAL 168 HOURS
