SELECT count(*) AS rows, CAST(13 AS BIGINT) AS columns FROM churn_customers
