-- Zero-filled counts of each (column, level, churn) and shares within each churn value.
WITH l AS (
  SELECT 'state' AS col, CAST(state AS VARCHAR) AS level, churn FROM subscribers
  UNION ALL SELECT 'area_code' AS col, CAST(area_code AS VARCHAR) AS level, churn FROM subscribers
  UNION ALL SELECT 'intl_plan' AS col, CAST(intl_plan AS VARCHAR) AS level, churn FROM subscribers
  UNION ALL SELECT 'vmail_plan' AS col, CAST(vmail_plan AS VARCHAR) AS level, churn FROM subscribers
  UNION ALL SELECT 'custserv_calls' AS col, CAST(custserv_calls AS VARCHAR) AS level, churn FROM subscribers
), lv AS (SELECT DISTINCT col, level FROM l),
ch AS (SELECT DISTINCT churn FROM subscribers),
c AS (SELECT col, level, churn, count(*) AS n FROM l GROUP BY ALL),
g AS (SELECT lv.col, lv.level, ch.churn, coalesce(c.n, 0) AS count
      FROM lv CROSS JOIN ch LEFT JOIN c ON c.col = lv.col AND c.level IS NOT DISTINCT FROM lv.level AND c.churn = ch.churn)
SELECT col AS "column", level, churn, count, count / sum(count) OVER (PARTITION BY col, churn) AS share FROM g
