-- Each usable correction once, priced.
-- uses: valid_rows
SELECT DISTINCT * FROM valid_rows WHERE change_id IS NOT NULL
