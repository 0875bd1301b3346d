-- uses: priced_history
WITH sales AS (
    SELECT date_trunc('month', order_date) AS month, category, product_id,
           sum(quantity) AS units, (sum(sales_revenue) * 100)::HUGEINT AS cents
    FROM priced_history WHERE status IN ('completed', 'shipped') GROUP BY ALL
), earlier AS (
    SELECT month + INTERVAL 1 MONTH AS month, category, product_id,
           units AS old_units, cents AS old_cents
    FROM sales
), products AS (
    SELECT *, old_cents * abs(units - old_units) AS moved, moved // old_units AS whole,
           sign(units - old_units) * (whole + (2 * (moved % old_units) + whole % 2 > old_units)::INT)
               AS volume
    FROM sales FULL JOIN earlier USING (month, category, product_id)
), sums AS (
    SELECT strftime(month, '%Y-%m') AS order_month, category, sum(old_cents) AS previous_revenue,
           sum(cents) FILTER (old_cents IS NULL) AS gained_revenue,
           sum(old_cents) FILTER (cents IS NULL) AS lost_revenue, sum(volume) AS volume_effect,
           sum(cents - old_cents - volume) AS price_effect, sum(cents) AS revenue
    FROM products
    WHERE month IN (SELECT month FROM sales INTERSECT SELECT month FROM earlier)
    GROUP BY ALL
)
SELECT order_month, category,
       (coalesce(COLUMNS(* EXCLUDE (order_month, category)), 0)::BIGINT * 0.01)::DECIMAL(20, 2)
FROM sums
