-- stream_contact_dedup: reference statement over views named after the raw tables.
SELECT contact_id, MIN(loaded_ts) AS first_loaded_ts, COUNT(*) AS copies
FROM contacts WHERE contact_id IS NOT NULL GROUP BY 1;
