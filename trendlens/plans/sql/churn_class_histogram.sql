WITH long AS (
  SELECT Churn, 'MonthlyCharges' AS feature, CAST(MonthlyCharges AS DOUBLE) AS value FROM churn_customers
  UNION ALL SELECT Churn, 'TotalCharges', CAST(TotalCharges AS DOUBLE) FROM churn_customers
  UNION ALL SELECT Churn, 'tenure', CAST(tenure AS DOUBLE) FROM churn_customers),
v AS (SELECT * FROM long WHERE Churn IN ('No', 'Yes') AND value IS NOT NULL),
r0 AS (SELECT Churn, feature, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY ALL),
r AS (SELECT Churn, feature,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 20 AS w FROM r),
b0 AS (SELECT v.Churn, v.feature, v.value, rw.lo, rw.w,
              greatest(least(CAST(floor((v.value - rw.lo) / rw.w) AS INTEGER), 19), 0) AS b
       FROM v JOIN rw USING (Churn, feature)),
b1 AS (SELECT *, CASE WHEN value < lo + b * w AND b > 0 THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (SELECT *, CASE WHEN value >= lo + (b1 + 1) * w AND b1 < 19 THEN b1 + 1 ELSE b1 END AS bin FROM b1),
c AS (SELECT Churn, feature, bin, count(*) AS rows FROM b2 GROUP BY ALL),
grid AS (SELECT rw.Churn, rw.feature, rw.lo, rw.w, g.bin FROM rw, range(0, 20) AS g(bin))
SELECT grid.Churn, grid.feature, CAST(grid.bin AS BIGINT) AS bin, grid.lo + grid.bin * grid.w AS bin_low,
       grid.lo + (grid.bin + 1) * grid.w AS bin_high, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c ON grid.Churn = c.Churn AND grid.feature = c.feature AND grid.bin = c.bin
