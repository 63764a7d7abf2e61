-- Each raw leg converted, with its first fault, which may be that it has no trip.
SELECT * REPLACE (
    if(fault[1] IS DISTINCT FROM 'missing_required' AND id_viagem NOT IN (SELECT id_viagem FROM silver_trips),
       ['orphan'], fault) AS fault
)
FROM converted_legs
