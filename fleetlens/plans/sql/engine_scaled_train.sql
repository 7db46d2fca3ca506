-- Training engine rows (each unit and cycle once) with rul, label_30 and min-max scaled columns.
WITH tr AS (SELECT DISTINCT ON (unit_id, cycle) * FROM engine_cycles WHERE run_set = 'train'),
s AS (SELECT
  min(setting1)::DOUBLE AS lo_setting1, max(setting1)::DOUBLE AS hi_setting1,
  min(setting2)::DOUBLE AS lo_setting2, max(setting2)::DOUBLE AS hi_setting2,
  min(setting3)::DOUBLE AS lo_setting3, max(setting3)::DOUBLE AS hi_setting3,
  min(s1)::DOUBLE AS lo_s1, max(s1)::DOUBLE AS hi_s1,
  min(s2)::DOUBLE AS lo_s2, max(s2)::DOUBLE AS hi_s2,
  min(s3)::DOUBLE AS lo_s3, max(s3)::DOUBLE AS hi_s3,
  min(s4)::DOUBLE AS lo_s4, max(s4)::DOUBLE AS hi_s4,
  min(s5)::DOUBLE AS lo_s5, max(s5)::DOUBLE AS hi_s5,
  min(s6)::DOUBLE AS lo_s6, max(s6)::DOUBLE AS hi_s6,
  min(s7)::DOUBLE AS lo_s7, max(s7)::DOUBLE AS hi_s7,
  min(s8)::DOUBLE AS lo_s8, max(s8)::DOUBLE AS hi_s8,
  min(s9)::DOUBLE AS lo_s9, max(s9)::DOUBLE AS hi_s9,
  min(s10)::DOUBLE AS lo_s10, max(s10)::DOUBLE AS hi_s10,
  min(s11)::DOUBLE AS lo_s11, max(s11)::DOUBLE AS hi_s11,
  min(s12)::DOUBLE AS lo_s12, max(s12)::DOUBLE AS hi_s12,
  min(s13)::DOUBLE AS lo_s13, max(s13)::DOUBLE AS hi_s13,
  min(s14)::DOUBLE AS lo_s14, max(s14)::DOUBLE AS hi_s14,
  min(s15)::DOUBLE AS lo_s15, max(s15)::DOUBLE AS hi_s15,
  min(s16)::DOUBLE AS lo_s16, max(s16)::DOUBLE AS hi_s16,
  min(s17)::DOUBLE AS lo_s17, max(s17)::DOUBLE AS hi_s17,
  min(s18)::DOUBLE AS lo_s18, max(s18)::DOUBLE AS hi_s18,
  min(s19)::DOUBLE AS lo_s19, max(s19)::DOUBLE AS hi_s19,
  min(s20)::DOUBLE AS lo_s20, max(s20)::DOUBLE AS hi_s20,
  min(s21)::DOUBLE AS lo_s21, max(s21)::DOUBLE AS hi_s21,
  min(cycle)::DOUBLE AS lo_cycle_norm, max(cycle)::DOUBLE AS hi_cycle_norm
  FROM tr)
SELECT unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) - cycle AS rul,
    CAST(max(cycle) OVER (PARTITION BY unit_id) - cycle <= 30 AS INTEGER) AS label_30,
    CASE WHEN s.hi_setting1 = s.lo_setting1 THEN CASE WHEN setting1 IS NOT NULL THEN 0.0 END ELSE (setting1 - s.lo_setting1) / (s.hi_setting1 - s.lo_setting1) END AS setting1,
    CASE WHEN s.hi_setting2 = s.lo_setting2 THEN CASE WHEN setting2 IS NOT NULL THEN 0.0 END ELSE (setting2 - s.lo_setting2) / (s.hi_setting2 - s.lo_setting2) END AS setting2,
    CASE WHEN s.hi_setting3 = s.lo_setting3 THEN CASE WHEN setting3 IS NOT NULL THEN 0.0 END ELSE (setting3 - s.lo_setting3) / (s.hi_setting3 - s.lo_setting3) END AS setting3,
    CASE WHEN s.hi_s1 = s.lo_s1 THEN CASE WHEN s1 IS NOT NULL THEN 0.0 END ELSE (s1 - s.lo_s1) / (s.hi_s1 - s.lo_s1) END AS s1,
    CASE WHEN s.hi_s2 = s.lo_s2 THEN CASE WHEN s2 IS NOT NULL THEN 0.0 END ELSE (s2 - s.lo_s2) / (s.hi_s2 - s.lo_s2) END AS s2,
    CASE WHEN s.hi_s3 = s.lo_s3 THEN CASE WHEN s3 IS NOT NULL THEN 0.0 END ELSE (s3 - s.lo_s3) / (s.hi_s3 - s.lo_s3) END AS s3,
    CASE WHEN s.hi_s4 = s.lo_s4 THEN CASE WHEN s4 IS NOT NULL THEN 0.0 END ELSE (s4 - s.lo_s4) / (s.hi_s4 - s.lo_s4) END AS s4,
    CASE WHEN s.hi_s5 = s.lo_s5 THEN CASE WHEN s5 IS NOT NULL THEN 0.0 END ELSE (s5 - s.lo_s5) / (s.hi_s5 - s.lo_s5) END AS s5,
    CASE WHEN s.hi_s6 = s.lo_s6 THEN CASE WHEN s6 IS NOT NULL THEN 0.0 END ELSE (s6 - s.lo_s6) / (s.hi_s6 - s.lo_s6) END AS s6,
    CASE WHEN s.hi_s7 = s.lo_s7 THEN CASE WHEN s7 IS NOT NULL THEN 0.0 END ELSE (s7 - s.lo_s7) / (s.hi_s7 - s.lo_s7) END AS s7,
    CASE WHEN s.hi_s8 = s.lo_s8 THEN CASE WHEN s8 IS NOT NULL THEN 0.0 END ELSE (s8 - s.lo_s8) / (s.hi_s8 - s.lo_s8) END AS s8,
    CASE WHEN s.hi_s9 = s.lo_s9 THEN CASE WHEN s9 IS NOT NULL THEN 0.0 END ELSE (s9 - s.lo_s9) / (s.hi_s9 - s.lo_s9) END AS s9,
    CASE WHEN s.hi_s10 = s.lo_s10 THEN CASE WHEN s10 IS NOT NULL THEN 0.0 END ELSE (s10 - s.lo_s10) / (s.hi_s10 - s.lo_s10) END AS s10,
    CASE WHEN s.hi_s11 = s.lo_s11 THEN CASE WHEN s11 IS NOT NULL THEN 0.0 END ELSE (s11 - s.lo_s11) / (s.hi_s11 - s.lo_s11) END AS s11,
    CASE WHEN s.hi_s12 = s.lo_s12 THEN CASE WHEN s12 IS NOT NULL THEN 0.0 END ELSE (s12 - s.lo_s12) / (s.hi_s12 - s.lo_s12) END AS s12,
    CASE WHEN s.hi_s13 = s.lo_s13 THEN CASE WHEN s13 IS NOT NULL THEN 0.0 END ELSE (s13 - s.lo_s13) / (s.hi_s13 - s.lo_s13) END AS s13,
    CASE WHEN s.hi_s14 = s.lo_s14 THEN CASE WHEN s14 IS NOT NULL THEN 0.0 END ELSE (s14 - s.lo_s14) / (s.hi_s14 - s.lo_s14) END AS s14,
    CASE WHEN s.hi_s15 = s.lo_s15 THEN CASE WHEN s15 IS NOT NULL THEN 0.0 END ELSE (s15 - s.lo_s15) / (s.hi_s15 - s.lo_s15) END AS s15,
    CASE WHEN s.hi_s16 = s.lo_s16 THEN CASE WHEN s16 IS NOT NULL THEN 0.0 END ELSE (s16 - s.lo_s16) / (s.hi_s16 - s.lo_s16) END AS s16,
    CASE WHEN s.hi_s17 = s.lo_s17 THEN CASE WHEN s17 IS NOT NULL THEN 0.0 END ELSE (s17 - s.lo_s17) / (s.hi_s17 - s.lo_s17) END AS s17,
    CASE WHEN s.hi_s18 = s.lo_s18 THEN CASE WHEN s18 IS NOT NULL THEN 0.0 END ELSE (s18 - s.lo_s18) / (s.hi_s18 - s.lo_s18) END AS s18,
    CASE WHEN s.hi_s19 = s.lo_s19 THEN CASE WHEN s19 IS NOT NULL THEN 0.0 END ELSE (s19 - s.lo_s19) / (s.hi_s19 - s.lo_s19) END AS s19,
    CASE WHEN s.hi_s20 = s.lo_s20 THEN CASE WHEN s20 IS NOT NULL THEN 0.0 END ELSE (s20 - s.lo_s20) / (s.hi_s20 - s.lo_s20) END AS s20,
    CASE WHEN s.hi_s21 = s.lo_s21 THEN CASE WHEN s21 IS NOT NULL THEN 0.0 END ELSE (s21 - s.lo_s21) / (s.hi_s21 - s.lo_s21) END AS s21,
    CASE WHEN s.hi_cycle_norm = s.lo_cycle_norm THEN CASE WHEN CAST(cycle AS DOUBLE) IS NOT NULL THEN 0.0 END ELSE (CAST(cycle AS DOUBLE) - s.lo_cycle_norm) / (s.hi_cycle_norm - s.lo_cycle_norm) END AS cycle_norm
FROM tr, s
