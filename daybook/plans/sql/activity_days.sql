SELECT user_id, d AS activity_date, true AS had_transactions_on_activity_date FROM active
