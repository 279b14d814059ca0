-- contacts_upsert: reference statement over views named after the raw tables.
SELECT contact_id, seller_id, site, created_ts, flavor, topic, subject, loaded_ts
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY loaded_ts) AS rn
  FROM contacts WHERE contact_id IS NOT NULL
) WHERE rn = 1;
