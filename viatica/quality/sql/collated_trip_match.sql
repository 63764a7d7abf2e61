-- The orphaned ids that match trips when case, accents and trailing spaces are ignored.
SELECT table_name, o.id_viagem, min(t.id_viagem) AS matched_id, count(*) AS candidates, row_count
FROM dq_orphan_children AS o
JOIN silver_trips AS t ON lower(strip_accents(rtrim(t.id_viagem, ' '))) = lower(strip_accents(rtrim(o.id_viagem, ' ')))
WHERE cause <> 'blank_id'
GROUP BY table_name, o.id_viagem, row_count
