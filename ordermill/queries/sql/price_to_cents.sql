-- uses: accepted_orders
SELECT row_pos, unit_price, (round(unit_price, 2) * 100)::BIGINT AS unit_price_cents
FROM accepted_orders
