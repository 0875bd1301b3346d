-- uses: raw_rows
SELECT * EXCLUDE (delivery_id, change_id, sent_at) FROM raw_rows WHERE row_pos IS NOT NULL
