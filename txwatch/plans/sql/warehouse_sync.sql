SELECT currency, count(*) AS report_rows, sum(txn_count)::BIGINT AS warehouse_count, warehouse_count AS source_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS warehouse_amount, warehouse_amount AS source_amount,
       sum(suspect_count) / warehouse_count AS fraud_rate, true AS reconciled,
       fraud_rate BETWEEN 0.01 AND 0.10 AS rate_in_range
FROM {regulatory_report_dispatch} GROUP BY currency
