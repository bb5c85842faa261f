WITH enc AS (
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
)
SELECT 'gender' AS column_name, count(CAST(gender AS DOUBLE)) AS count, avg(CAST(gender AS DOUBLE)) AS mean, stddev_samp(CAST(gender AS DOUBLE)) AS std, min(CAST(gender AS DOUBLE)) AS min, quantile_cont(CAST(gender AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(gender AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(gender AS DOUBLE), 0.75) AS q75, max(CAST(gender AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'SeniorCitizen' AS column_name, count(CAST(SeniorCitizen AS DOUBLE)) AS count, avg(CAST(SeniorCitizen AS DOUBLE)) AS mean, stddev_samp(CAST(SeniorCitizen AS DOUBLE)) AS std, min(CAST(SeniorCitizen AS DOUBLE)) AS min, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.75) AS q75, max(CAST(SeniorCitizen AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'Partner' AS column_name, count(CAST(Partner AS DOUBLE)) AS count, avg(CAST(Partner AS DOUBLE)) AS mean, stddev_samp(CAST(Partner AS DOUBLE)) AS std, min(CAST(Partner AS DOUBLE)) AS min, quantile_cont(CAST(Partner AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(Partner AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(Partner AS DOUBLE), 0.75) AS q75, max(CAST(Partner AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'PhoneService' AS column_name, count(CAST(PhoneService AS DOUBLE)) AS count, avg(CAST(PhoneService AS DOUBLE)) AS mean, stddev_samp(CAST(PhoneService AS DOUBLE)) AS std, min(CAST(PhoneService AS DOUBLE)) AS min, quantile_cont(CAST(PhoneService AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(PhoneService AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(PhoneService AS DOUBLE), 0.75) AS q75, max(CAST(PhoneService AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'StreamingTV' AS column_name, count(CAST(StreamingTV AS DOUBLE)) AS count, avg(CAST(StreamingTV AS DOUBLE)) AS mean, stddev_samp(CAST(StreamingTV AS DOUBLE)) AS std, min(CAST(StreamingTV AS DOUBLE)) AS min, quantile_cont(CAST(StreamingTV AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(StreamingTV AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(StreamingTV AS DOUBLE), 0.75) AS q75, max(CAST(StreamingTV AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'InternetService' AS column_name, count(CAST(InternetService AS DOUBLE)) AS count, avg(CAST(InternetService AS DOUBLE)) AS mean, stddev_samp(CAST(InternetService AS DOUBLE)) AS std, min(CAST(InternetService AS DOUBLE)) AS min, quantile_cont(CAST(InternetService AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(InternetService AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(InternetService AS DOUBLE), 0.75) AS q75, max(CAST(InternetService AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'PaperlessBilling' AS column_name, count(CAST(PaperlessBilling AS DOUBLE)) AS count, avg(CAST(PaperlessBilling AS DOUBLE)) AS mean, stddev_samp(CAST(PaperlessBilling AS DOUBLE)) AS std, min(CAST(PaperlessBilling AS DOUBLE)) AS min, quantile_cont(CAST(PaperlessBilling AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(PaperlessBilling AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(PaperlessBilling AS DOUBLE), 0.75) AS q75, max(CAST(PaperlessBilling AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'tenure' AS column_name, count(CAST(tenure AS DOUBLE)) AS count, avg(CAST(tenure AS DOUBLE)) AS mean, stddev_samp(CAST(tenure AS DOUBLE)) AS std, min(CAST(tenure AS DOUBLE)) AS min, quantile_cont(CAST(tenure AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(tenure AS DOUBLE), 0.75) AS q75, max(CAST(tenure AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'MonthlyCharges' AS column_name, count(CAST(MonthlyCharges AS DOUBLE)) AS count, avg(CAST(MonthlyCharges AS DOUBLE)) AS mean, stddev_samp(CAST(MonthlyCharges AS DOUBLE)) AS std, min(CAST(MonthlyCharges AS DOUBLE)) AS min, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.75) AS q75, max(CAST(MonthlyCharges AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'TotalCharges' AS column_name, count(CAST(TotalCharges AS DOUBLE)) AS count, avg(CAST(TotalCharges AS DOUBLE)) AS mean, stddev_samp(CAST(TotalCharges AS DOUBLE)) AS std, min(CAST(TotalCharges AS DOUBLE)) AS min, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.75) AS q75, max(CAST(TotalCharges AS DOUBLE)) AS max FROM enc
UNION ALL
SELECT 'Churn' AS column_name, count(CAST(Churn AS DOUBLE)) AS count, avg(CAST(Churn AS DOUBLE)) AS mean, stddev_samp(CAST(Churn AS DOUBLE)) AS std, min(CAST(Churn AS DOUBLE)) AS min, quantile_cont(CAST(Churn AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(Churn AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(Churn AS DOUBLE), 0.75) AS q75, max(CAST(Churn AS DOUBLE)) AS max FROM enc
