-- The pairs of trip and converted leg number on several raw rows.
SELECT id_viagem, parsed AS sequencia_trecho, count(*) AS row_count, count(DISTINCT to_json(l)::VARCHAR) AS versions
FROM raw_trecho AS l JOIN parse_leg_sequences ON raw_text = l.sequencia_trecho
WHERE trim(id_viagem, ' ') <> '' AND status = 'ok'
GROUP BY id_viagem, parsed
HAVING count(*) > 1
