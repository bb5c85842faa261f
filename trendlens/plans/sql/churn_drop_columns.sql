SELECT gender, SeniorCitizen, Partner, PhoneService, StreamingTV, InternetService, PaperlessBilling,
       tenure, MonthlyCharges, TotalCharges, Churn
FROM churn_customers
