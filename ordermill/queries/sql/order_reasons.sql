-- uses: judged_feed
SELECT row_pos, rejection_reasons, accepted FROM judged_feed
