SELECT * FROM churn_customers
WHERE Churn IN ('Yes', 'No') AND tenure IS NOT NULL AND tenure >= 0 AND MonthlyCharges IS NOT NULL
