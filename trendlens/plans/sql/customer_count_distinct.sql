SELECT count(DISTINCT customerID) AS customers, count(*) AS rows FROM churn_customers
