-- The child ids without a silver trip, why, and what they carry.
SELECT table_name, id_viagem,
       CASE WHEN coalesce(trim(id_viagem, ' '), '') = '' THEN 'blank_id'
            WHEN id_viagem IN (SELECT id_viagem FROM raw_viagem) THEN 'trip_refused'
            ELSE 'unknown_trip' END AS cause,
       count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM child_rows ANTI JOIN silver_trips USING (id_viagem)
GROUP BY table_name, id_viagem
