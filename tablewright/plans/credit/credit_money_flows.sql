WITH flows AS (
    SELECT custid, [v FOR v IN [repay_12m, transfer_in_12m] IF isfinite(v)] AS ins,
        [v FOR v IN [spend_12m, cash_out_12m, transfer_out_12m, fee_12m] IF isfinite(v)] AS outs
    FROM credit_records
)
SELECT custid, coalesce(list_sum(ins), 0) AS money_in, coalesce(list_sum(outs), 0) AS money_out,
    len(ins)::INT AS money_in_parts, len(outs)::INT AS money_out_parts
FROM flows
