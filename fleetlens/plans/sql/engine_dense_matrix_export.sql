-- Smoothed training features as float32 arrays with rul labels.
WITH l AS ({{engine_rul_labels}})
SELECT unit_id, cycle, [CAST(setting1 AS FLOAT), CAST(setting2 AS FLOAT), CAST(setting3 AS FLOAT), CAST(cycle_norm AS FLOAT), CAST(s1 AS FLOAT), CAST(s2 AS FLOAT), CAST(s3 AS FLOAT), CAST(s4 AS FLOAT), CAST(s5 AS FLOAT), CAST(s6 AS FLOAT), CAST(s7 AS FLOAT), CAST(s8 AS FLOAT), CAST(s9 AS FLOAT), CAST(s10 AS FLOAT), CAST(s11 AS FLOAT), CAST(s12 AS FLOAT), CAST(s13 AS FLOAT), CAST(s14 AS FLOAT), CAST(s15 AS FLOAT), CAST(s16 AS FLOAT), CAST(s17 AS FLOAT), CAST(s18 AS FLOAT), CAST(s19 AS FLOAT), CAST(s20 AS FLOAT), CAST(s21 AS FLOAT)] AS features, rul AS label FROM l
