WITH shop AS (
    SELECT customer_id, sum(if(isfinite(amt), amt, 0)) AS shop_amt FROM purchases GROUP BY ALL
),
dining AS (
    SELECT customer_id, sum(if(isfinite(total_bill), total_bill, 0)) AS dining_amt
    FROM bills
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
credit AS (SELECT custid, custid AS customer_id, credit_limit FROM credit_records)
SELECT customer_id, shop_amt, dining_amt,
    CASE WHEN isfinite(credit_limit) THEN credit_limit END AS credit_limit,
    shop_amt + dining_amt AS total_strict,
    coalesce(shop_amt + dining_amt, shop_amt, dining_amt) AS total_filled,
    shop_amt IS NOT NULL AND dining_amt IS NOT NULL AND custid IS NOT NULL AS in_all
FROM shop FULL JOIN dining USING (customer_id) FULL JOIN credit USING (customer_id)
