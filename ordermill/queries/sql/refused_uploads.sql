-- uses: file_outcomes
SELECT file_id, file_name, outcome, cause FROM file_outcomes WHERE outcome <> 'ok'
