SELECT CAST(CASE WHEN gender IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY gender IS NULL ORDER BY gender COLLATE "C") - 1 END AS BIGINT) AS gender,
       CAST(CASE WHEN SeniorCitizen IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY SeniorCitizen IS NULL ORDER BY SeniorCitizen COLLATE "C") - 1 END AS BIGINT) AS SeniorCitizen,
       CAST(CASE WHEN Partner IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY Partner IS NULL ORDER BY Partner COLLATE "C") - 1 END AS BIGINT) AS Partner,
       CAST(CASE WHEN PhoneService IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY PhoneService IS NULL ORDER BY PhoneService COLLATE "C") - 1 END AS BIGINT) AS PhoneService,
       CAST(CASE WHEN StreamingTV IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY StreamingTV IS NULL ORDER BY StreamingTV COLLATE "C") - 1 END AS BIGINT) AS StreamingTV,
       CAST(CASE WHEN InternetService IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY InternetService IS NULL ORDER BY InternetService COLLATE "C") - 1 END AS BIGINT) AS InternetService,
       CAST(CASE WHEN PaperlessBilling IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY PaperlessBilling IS NULL ORDER BY PaperlessBilling COLLATE "C") - 1 END AS BIGINT) AS PaperlessBilling,
       tenure,
       MonthlyCharges,
       TotalCharges,
       CAST(CASE WHEN Churn IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY Churn IS NULL ORDER BY Churn COLLATE "C") - 1 END AS BIGINT) AS Churn
FROM churn_customers
