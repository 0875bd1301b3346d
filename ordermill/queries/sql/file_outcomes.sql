-- Whether a run would use each upload, and if not, why.
-- uses: check_file_schemas
SELECT file_id, file_name, received_at,
       CASE WHEN verdict <> 'ok' THEN 'input_error'
            WHEN schema_ok THEN 'ok' ELSE 'schema_error' END AS outcome,
       CASE WHEN verdict <> 'ok' THEN verdict
            ELSE concat_ws('; ', 'missing_columns: ' || nullif(missing_columns, ''),
                           'duplicate_columns: ' || nullif(duplicate_columns, '')) END AS cause
FROM order_files JOIN check_order_files USING (file_id) LEFT JOIN check_file_schemas USING (file_id)
