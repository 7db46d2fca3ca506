-- Remaining cycles, 30-cycle label and the scaled columns averaged over each unit's last 10 cycles.
WITH sc AS ({{engine_scaled_train}})
SELECT unit_id, cycle, rul, label_30,
  avg(cycle_norm) OVER w AS cycle_norm,
  avg(setting1) OVER w AS setting1,
  avg(setting2) OVER w AS setting2,
  avg(setting3) OVER w AS setting3,
  avg(s1) OVER w AS s1,
  avg(s2) OVER w AS s2,
  avg(s3) OVER w AS s3,
  avg(s4) OVER w AS s4,
  avg(s5) OVER w AS s5,
  avg(s6) OVER w AS s6,
  avg(s7) OVER w AS s7,
  avg(s8) OVER w AS s8,
  avg(s9) OVER w AS s9,
  avg(s10) OVER w AS s10,
  avg(s11) OVER w AS s11,
  avg(s12) OVER w AS s12,
  avg(s13) OVER w AS s13,
  avg(s14) OVER w AS s14,
  avg(s15) OVER w AS s15,
  avg(s16) OVER w AS s16,
  avg(s17) OVER w AS s17,
  avg(s18) OVER w AS s18,
  avg(s19) OVER w AS s19,
  avg(s20) OVER w AS s20,
  avg(s21) OVER w AS s21
FROM sc WINDOW w AS (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
