-- The feed's accepted rows, priced.
-- uses: valid_rows, judged_feed
SELECT * FROM valid_rows WHERE row_pos IN (SELECT row_pos FROM judged_feed WHERE accepted)
