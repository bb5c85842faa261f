WITH long AS (
  SELECT 'gender' AS feature, gender AS value, Churn FROM churn_customers
  UNION ALL SELECT 'Partner', Partner, Churn FROM churn_customers
  UNION ALL SELECT 'SeniorCitizen', SeniorCitizen, Churn FROM churn_customers
  UNION ALL SELECT 'PhoneService', PhoneService, Churn FROM churn_customers
  UNION ALL SELECT 'StreamingTV', StreamingTV, Churn FROM churn_customers
  UNION ALL SELECT 'InternetService', InternetService, Churn FROM churn_customers
  UNION ALL SELECT 'PaperlessBilling', PaperlessBilling, Churn FROM churn_customers)
SELECT feature, value, Churn, count(*) AS rows FROM long
WHERE value IS NOT NULL AND Churn IS NOT NULL GROUP BY ALL
