WITH cells AS (
    SELECT custid, regexp_extract(feature, '\d+m$') AS look_back,
        regexp_replace(feature, '_\d+m$', '') AS behaviour, v
    FROM credit_records UNPIVOT (v FOR feature IN (COLUMNS('_\d+m$')))
    WHERE isfinite(v)
)
SELECT *
FROM cells PIVOT (max(v) FOR behaviour IN (
    'spend', 'repay', 'cash_out', 'balance', 'overdue_amt', 'transfer_in', 'transfer_out', 'fee',
    'night_share', 'online_share', 'fail_rate', 'min_pay_rate'
))
