SELECT * EXCLUDE (n_sightings) FROM message_waits
