-- The 10-cycle history of scaled features ending at each cycle (complete windows only).
WITH sc AS ({{engine_scaled_train}}),
r AS (SELECT *, [setting1, setting2, setting3, cycle_norm, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21] AS v, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS rn FROM sc),
w AS (SELECT unit_id, cycle, label_30, rul, rn, list(v) OVER (PARTITION BY unit_id ORDER BY cycle
        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS "window" FROM r)
SELECT unit_id, cycle, "window", label_30, rul FROM w WHERE rn >= 10
