-- The keyed store with 32-bit counts (null when out of range).
SELECT word, TRY_CAST(count AS INTEGER) AS count FROM ip_hit_store
