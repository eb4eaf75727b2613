-- Every row of the keyed store.
SELECT word, count FROM ip_hit_store
