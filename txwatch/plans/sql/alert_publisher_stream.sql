-- All but the spelling of the value.
SELECT 'fraud-alerts' AS topic, account_id AS msg_key, transaction_id, amount, event_time, risk_score, risk_level
FROM {suspect_messages}
