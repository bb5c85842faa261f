WITH latest AS (
    SELECT customerID, tenure, Churn, InternetService
    FROM churn_customers
    WHERE Churn IN ('Yes', 'No') AND tenure >= 0
    QUALIFY row_number() OVER (
        PARTITION BY customerID ORDER BY UpdatedAt DESC, tenure DESC, Churn DESC, InternetService DESC
    ) = 1
),
durations AS (
    SELECT DISTINCT InternetService, tenure FROM latest
),
counts AS (
    SELECT d.InternetService, d.tenure, count(*) AS at_risk,
           count(*) FILTER (WHERE l.tenure = d.tenure AND l.Churn = 'Yes') AS churned
    FROM durations AS d
    JOIN latest AS l ON l.InternetService = d.InternetService AND l.tenure >= d.tenure
    GROUP BY ALL
)
SELECT InternetService, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY InternetService ORDER BY tenure) AS survival
FROM counts
