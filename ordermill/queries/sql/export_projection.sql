-- uses: priced_history
SELECT * FROM priced_history
