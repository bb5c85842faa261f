SELECT Churn, count(*) AS rows FROM churn_customers WHERE Churn IS NOT NULL GROUP BY Churn
