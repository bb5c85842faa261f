SELECT Churn, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM churn_customers WHERE Churn IS NOT NULL GROUP BY Churn
