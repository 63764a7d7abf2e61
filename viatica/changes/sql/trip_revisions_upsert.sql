-- The last version of each trip, unless that is a withdrawal.
SELECT * EXCLUDE (withdrawn, publicado_em, version_no, is_last) FROM trip_versions WHERE is_last AND NOT withdrawn
