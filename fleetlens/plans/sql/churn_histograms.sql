-- 30-bin histograms of the numeric subscriber columns, overall and per churn class, shared edges.
WITH s AS (SELECT
  min(account_length)::DOUBLE AS lo_account_length, max(account_length)::DOUBLE AS hi_account_length,
  min(vmail_message)::DOUBLE AS lo_vmail_message, max(vmail_message)::DOUBLE AS hi_vmail_message,
  min(day_mins)::DOUBLE AS lo_day_mins, max(day_mins)::DOUBLE AS hi_day_mins,
  min(day_calls)::DOUBLE AS lo_day_calls, max(day_calls)::DOUBLE AS hi_day_calls,
  min(day_charge)::DOUBLE AS lo_day_charge, max(day_charge)::DOUBLE AS hi_day_charge,
  min(eve_mins)::DOUBLE AS lo_eve_mins, max(eve_mins)::DOUBLE AS hi_eve_mins,
  min(eve_calls)::DOUBLE AS lo_eve_calls, max(eve_calls)::DOUBLE AS hi_eve_calls,
  min(eve_charge)::DOUBLE AS lo_eve_charge, max(eve_charge)::DOUBLE AS hi_eve_charge,
  min(night_mins)::DOUBLE AS lo_night_mins, max(night_mins)::DOUBLE AS hi_night_mins,
  min(night_calls)::DOUBLE AS lo_night_calls, max(night_calls)::DOUBLE AS hi_night_calls,
  min(night_charge)::DOUBLE AS lo_night_charge, max(night_charge)::DOUBLE AS hi_night_charge,
  min(intl_mins)::DOUBLE AS lo_intl_mins, max(intl_mins)::DOUBLE AS hi_intl_mins,
  min(intl_calls)::DOUBLE AS lo_intl_calls, max(intl_calls)::DOUBLE AS hi_intl_calls,
  min(intl_charge)::DOUBLE AS lo_intl_charge, max(intl_charge)::DOUBLE AS hi_intl_charge,
  min(custserv_calls)::DOUBLE AS lo_custserv_calls, max(custserv_calls)::DOUBLE AS hi_custserv_calls
  FROM subscribers),
v AS (
  SELECT 'account_length' AS col, g.grp, CASE WHEN s.hi_account_length = s.lo_account_length THEN 0 ELSE least(floor(30 * (account_length - s.lo_account_length) / (s.hi_account_length - s.lo_account_length)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE account_length IS NOT NULL
  UNION ALL SELECT 'vmail_message' AS col, g.grp, CASE WHEN s.hi_vmail_message = s.lo_vmail_message THEN 0 ELSE least(floor(30 * (vmail_message - s.lo_vmail_message) / (s.hi_vmail_message - s.lo_vmail_message)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE vmail_message IS NOT NULL
  UNION ALL SELECT 'day_mins' AS col, g.grp, CASE WHEN s.hi_day_mins = s.lo_day_mins THEN 0 ELSE least(floor(30 * (day_mins - s.lo_day_mins) / (s.hi_day_mins - s.lo_day_mins)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE day_mins IS NOT NULL
  UNION ALL SELECT 'day_calls' AS col, g.grp, CASE WHEN s.hi_day_calls = s.lo_day_calls THEN 0 ELSE least(floor(30 * (day_calls - s.lo_day_calls) / (s.hi_day_calls - s.lo_day_calls)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE day_calls IS NOT NULL
  UNION ALL SELECT 'day_charge' AS col, g.grp, CASE WHEN s.hi_day_charge = s.lo_day_charge THEN 0 ELSE least(floor(30 * (day_charge - s.lo_day_charge) / (s.hi_day_charge - s.lo_day_charge)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE day_charge IS NOT NULL
  UNION ALL SELECT 'eve_mins' AS col, g.grp, CASE WHEN s.hi_eve_mins = s.lo_eve_mins THEN 0 ELSE least(floor(30 * (eve_mins - s.lo_eve_mins) / (s.hi_eve_mins - s.lo_eve_mins)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE eve_mins IS NOT NULL
  UNION ALL SELECT 'eve_calls' AS col, g.grp, CASE WHEN s.hi_eve_calls = s.lo_eve_calls THEN 0 ELSE least(floor(30 * (eve_calls - s.lo_eve_calls) / (s.hi_eve_calls - s.lo_eve_calls)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE eve_calls IS NOT NULL
  UNION ALL SELECT 'eve_charge' AS col, g.grp, CASE WHEN s.hi_eve_charge = s.lo_eve_charge THEN 0 ELSE least(floor(30 * (eve_charge - s.lo_eve_charge) / (s.hi_eve_charge - s.lo_eve_charge)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE eve_charge IS NOT NULL
  UNION ALL SELECT 'night_mins' AS col, g.grp, CASE WHEN s.hi_night_mins = s.lo_night_mins THEN 0 ELSE least(floor(30 * (night_mins - s.lo_night_mins) / (s.hi_night_mins - s.lo_night_mins)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE night_mins IS NOT NULL
  UNION ALL SELECT 'night_calls' AS col, g.grp, CASE WHEN s.hi_night_calls = s.lo_night_calls THEN 0 ELSE least(floor(30 * (night_calls - s.lo_night_calls) / (s.hi_night_calls - s.lo_night_calls)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE night_calls IS NOT NULL
  UNION ALL SELECT 'night_charge' AS col, g.grp, CASE WHEN s.hi_night_charge = s.lo_night_charge THEN 0 ELSE least(floor(30 * (night_charge - s.lo_night_charge) / (s.hi_night_charge - s.lo_night_charge)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE night_charge IS NOT NULL
  UNION ALL SELECT 'intl_mins' AS col, g.grp, CASE WHEN s.hi_intl_mins = s.lo_intl_mins THEN 0 ELSE least(floor(30 * (intl_mins - s.lo_intl_mins) / (s.hi_intl_mins - s.lo_intl_mins)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE intl_mins IS NOT NULL
  UNION ALL SELECT 'intl_calls' AS col, g.grp, CASE WHEN s.hi_intl_calls = s.lo_intl_calls THEN 0 ELSE least(floor(30 * (intl_calls - s.lo_intl_calls) / (s.hi_intl_calls - s.lo_intl_calls)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE intl_calls IS NOT NULL
  UNION ALL SELECT 'intl_charge' AS col, g.grp, CASE WHEN s.hi_intl_charge = s.lo_intl_charge THEN 0 ELSE least(floor(30 * (intl_charge - s.lo_intl_charge) / (s.hi_intl_charge - s.lo_intl_charge)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE intl_charge IS NOT NULL
  UNION ALL SELECT 'custserv_calls' AS col, g.grp, CASE WHEN s.hi_custserv_calls = s.lo_custserv_calls THEN 0 ELSE least(floor(30 * (custserv_calls - s.lo_custserv_calls) / (s.hi_custserv_calls - s.lo_custserv_calls)), 29) END AS bin FROM subscribers, s, (SELECT 'all' AS grp UNION ALL SELECT 'x') g0(grp0), LATERAL (SELECT CASE WHEN g0.grp0 = 'all' THEN 'all' ELSE churn END AS grp) g WHERE custserv_calls IS NOT NULL
), e AS (
  SELECT 'account_length' AS col, lo_account_length AS lo, hi_account_length AS hi FROM s
  UNION ALL SELECT 'vmail_message' AS col, lo_vmail_message AS lo, hi_vmail_message AS hi FROM s
  UNION ALL SELECT 'day_mins' AS col, lo_day_mins AS lo, hi_day_mins AS hi FROM s
  UNION ALL SELECT 'day_calls' AS col, lo_day_calls AS lo, hi_day_calls AS hi FROM s
  UNION ALL SELECT 'day_charge' AS col, lo_day_charge AS lo, hi_day_charge AS hi FROM s
  UNION ALL SELECT 'eve_mins' AS col, lo_eve_mins AS lo, hi_eve_mins AS hi FROM s
  UNION ALL SELECT 'eve_calls' AS col, lo_eve_calls AS lo, hi_eve_calls AS hi FROM s
  UNION ALL SELECT 'eve_charge' AS col, lo_eve_charge AS lo, hi_eve_charge AS hi FROM s
  UNION ALL SELECT 'night_mins' AS col, lo_night_mins AS lo, hi_night_mins AS hi FROM s
  UNION ALL SELECT 'night_calls' AS col, lo_night_calls AS lo, hi_night_calls AS hi FROM s
  UNION ALL SELECT 'night_charge' AS col, lo_night_charge AS lo, hi_night_charge AS hi FROM s
  UNION ALL SELECT 'intl_mins' AS col, lo_intl_mins AS lo, hi_intl_mins AS hi FROM s
  UNION ALL SELECT 'intl_calls' AS col, lo_intl_calls AS lo, hi_intl_calls AS hi FROM s
  UNION ALL SELECT 'intl_charge' AS col, lo_intl_charge AS lo, hi_intl_charge AS hi FROM s
  UNION ALL SELECT 'custserv_calls' AS col, lo_custserv_calls AS lo, hi_custserv_calls AS hi FROM s
), grid AS (
  SELECT e.col, g.grp, b.bin, e.lo, e.hi, (e.hi - e.lo) / 30 AS width
  FROM e, (VALUES ('all'), ('True.'), ('False.')) g(grp), range(0, 30) b(bin)
), c AS (SELECT col, grp, bin, count(*) AS n FROM v GROUP BY ALL),
f AS (
  SELECT grid.col, grid.grp, CAST(grid.bin AS INTEGER) AS bin, grid.lo + grid.bin * grid.width AS lower,
         grid.lo + (grid.bin + 1) * grid.width AS upper, coalesce(c.n, 0) AS count, grid.width
  FROM grid LEFT JOIN c ON c.col = grid.col AND c.grp = grid.grp AND c.bin = grid.bin
)
SELECT col AS "column", grp, bin, lower, upper, count,
       CASE WHEN width > 0 THEN count / (sum(count) OVER (PARTITION BY col, grp) * width) END AS density
FROM f
