SELECT level AS subscription_type, count(user_id) AS total_subscriptions_by_type FROM stored_users GROUP BY ALL
