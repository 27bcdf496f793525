-- uses: decoded_bodies
SELECT * EXCLUDE (correction_id) FROM decoded_bodies WHERE correction_id IS NULL
