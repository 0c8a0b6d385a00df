-- uses: kept_lines
SELECT stock_code, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS breach_lines,
    sum(quantity)::BIGINT AS breach_units, min(unit_price) AS lowest_price,
    sum((min_advertised_price - unit_price) * quantity) AS shortfall
FROM kept_lines JOIN sku_limits USING (stock_code)
WHERE sale_date IS NOT NULL AND unit_price < min_advertised_price AND NOT isnan(min_advertised_price)
GROUP BY stock_code, week_start
