SELECT * FROM churn_customers WHERE Churn = 'Yes'
