-- The latest usable correction of each order.
-- uses: usable_corrections
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM usable_corrections
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, change_id DESC) = 1
