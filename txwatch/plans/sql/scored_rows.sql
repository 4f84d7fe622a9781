-- Every landed row with the rules' flags, its risk and its amount in cents.
SELECT * EXCLUDE (type_limit),
       coalesce(channel = 'ATM' AND amount > 40000 OR amount < 1, false) AS velocity_flag,
       coalesce(amount > type_limit, false) AS high_amount_flag,
       coalesce(amount < 1, false) AS card_testing_flag,
       high_amount_flag OR card_testing_flag AS amount_flag,
       coalesce(location_country IN ('Russia', 'North Korea', 'Iran', 'Belarus'), false) AS geo_flag,
       velocity_flag OR amount_flag OR geo_flag AS is_fraud_suspect,
       velocity_flag::INT + amount_flag::INT + geo_flag::INT AS risk_score,
       ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][risk_score + 1] AS risk_level,
       CASE WHEN abs(amount) < 1e12 THEN amount::VARCHAR::DECIMAL(18, 2) END AS cents
FROM {timed_rows} LEFT JOIN {type_limits} USING (transaction_type)
