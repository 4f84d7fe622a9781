SELECT month_start, listed_category,
       (row_number() OVER (
           PARTITION BY month_start, listed_category ORDER BY fraud_count DESC, merchant_id
       ))::INT AS rank_no,
       merchant_id, listed_name, txn_count, fraud_count, suspect_accounts
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, listed_category, merchant_id, listed_name,
           count(*) AS txn_count, count(*) FILTER (is_fraud_suspect) AS fraud_count,
           count(DISTINCT account_id) FILTER (is_fraud_suspect) AS suspect_accounts
    FROM {payments} JOIN {listed_merchants} ON lower(trim(merchant_name, ' ')) = listed_as
    WHERE event_time IS NOT NULL GROUP BY ALL
)
WHERE fraud_count > 0 QUALIFY rank_no <= 10
