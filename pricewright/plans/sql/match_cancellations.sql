-- uses: kept_lines, line_outcomes
SELECT s.customer_id, s.stock_code, s.unit_price, s.invoice_date, sold_qty, count(*) AS cancellations,
    sum(abs(c.quantity))::BIGINT AS cancelled_qty, greatest(sold_qty - sum(abs(c.quantity)), 0)::BIGINT AS net_qty
FROM (FROM line_outcomes WHERE line_outcome = 'cancelled' AND quantity <> 0 AND invoice_date IS NOT NULL) c
ASOF JOIN (
    SELECT customer_id, stock_code, unit_price, invoice_date, sum(quantity)::BIGINT AS sold_qty
    FROM kept_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
) s ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.unit_price = s.unit_price
    AND c.invoice_date >= s.invoice_date
GROUP BY s.customer_id, s.stock_code, s.unit_price, s.invoice_date, sold_qty
