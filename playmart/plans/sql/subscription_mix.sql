SELECT level AS subscription_type, count(user_id) AS total_subscriptions_by_type
FROM users GROUP BY ALL ORDER BY 2, 1 NULLS LAST LIMIT 10
