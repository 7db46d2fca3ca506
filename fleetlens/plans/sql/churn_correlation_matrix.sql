-- Pairwise-complete Pearson correlation of every ordered pair of numeric subscriber columns.
SELECT 'account_length' AS col_a, 'account_length' AS col_b, regr_count(account_length, account_length) AS n, CASE WHEN regr_count(account_length, account_length) >= 2 AND regr_sxx(account_length, account_length) > 0 AND regr_syy(account_length, account_length) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'area_code' AS col_b, regr_count(area_code, account_length) AS n, CASE WHEN regr_count(area_code, account_length) >= 2 AND regr_sxx(area_code, account_length) > 0 AND regr_syy(area_code, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(area_code, account_length) / sqrt(regr_sxx(area_code, account_length) * regr_syy(area_code, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'vmail_message' AS col_b, regr_count(vmail_message, account_length) AS n, CASE WHEN regr_count(vmail_message, account_length) >= 2 AND regr_sxx(vmail_message, account_length) > 0 AND regr_syy(vmail_message, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vmail_message, account_length) / sqrt(regr_sxx(vmail_message, account_length) * regr_syy(vmail_message, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'day_mins' AS col_b, regr_count(day_mins, account_length) AS n, CASE WHEN regr_count(day_mins, account_length) >= 2 AND regr_sxx(day_mins, account_length) > 0 AND regr_syy(day_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, account_length) / sqrt(regr_sxx(day_mins, account_length) * regr_syy(day_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'day_calls' AS col_b, regr_count(day_calls, account_length) AS n, CASE WHEN regr_count(day_calls, account_length) >= 2 AND regr_sxx(day_calls, account_length) > 0 AND regr_syy(day_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, account_length) / sqrt(regr_sxx(day_calls, account_length) * regr_syy(day_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, account_length) AS n, CASE WHEN regr_count(day_charge, account_length) >= 2 AND regr_sxx(day_charge, account_length) > 0 AND regr_syy(day_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, account_length) / sqrt(regr_sxx(day_charge, account_length) * regr_syy(day_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, account_length) AS n, CASE WHEN regr_count(eve_mins, account_length) >= 2 AND regr_sxx(eve_mins, account_length) > 0 AND regr_syy(eve_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, account_length) / sqrt(regr_sxx(eve_mins, account_length) * regr_syy(eve_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, account_length) AS n, CASE WHEN regr_count(eve_calls, account_length) >= 2 AND regr_sxx(eve_calls, account_length) > 0 AND regr_syy(eve_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, account_length) / sqrt(regr_sxx(eve_calls, account_length) * regr_syy(eve_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, account_length) AS n, CASE WHEN regr_count(eve_charge, account_length) >= 2 AND regr_sxx(eve_charge, account_length) > 0 AND regr_syy(eve_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, account_length) / sqrt(regr_sxx(eve_charge, account_length) * regr_syy(eve_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, account_length) AS n, CASE WHEN regr_count(night_mins, account_length) >= 2 AND regr_sxx(night_mins, account_length) > 0 AND regr_syy(night_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, account_length) / sqrt(regr_sxx(night_mins, account_length) * regr_syy(night_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, account_length) AS n, CASE WHEN regr_count(night_calls, account_length) >= 2 AND regr_sxx(night_calls, account_length) > 0 AND regr_syy(night_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, account_length) / sqrt(regr_sxx(night_calls, account_length) * regr_syy(night_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, account_length) AS n, CASE WHEN regr_count(night_charge, account_length) >= 2 AND regr_sxx(night_charge, account_length) > 0 AND regr_syy(night_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, account_length) / sqrt(regr_sxx(night_charge, account_length) * regr_syy(night_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, account_length) AS n, CASE WHEN regr_count(intl_mins, account_length) >= 2 AND regr_sxx(intl_mins, account_length) > 0 AND regr_syy(intl_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, account_length) / sqrt(regr_sxx(intl_mins, account_length) * regr_syy(intl_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, account_length) AS n, CASE WHEN regr_count(intl_calls, account_length) >= 2 AND regr_sxx(intl_calls, account_length) > 0 AND regr_syy(intl_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, account_length) / sqrt(regr_sxx(intl_calls, account_length) * regr_syy(intl_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, account_length) AS n, CASE WHEN regr_count(intl_charge, account_length) >= 2 AND regr_sxx(intl_charge, account_length) > 0 AND regr_syy(intl_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, account_length) / sqrt(regr_sxx(intl_charge, account_length) * regr_syy(intl_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'account_length' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, account_length) AS n, CASE WHEN regr_count(custserv_calls, account_length) >= 2 AND regr_sxx(custserv_calls, account_length) > 0 AND regr_syy(custserv_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, account_length) / sqrt(regr_sxx(custserv_calls, account_length) * regr_syy(custserv_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'account_length' AS col_b, regr_count(area_code, account_length) AS n, CASE WHEN regr_count(area_code, account_length) >= 2 AND regr_sxx(area_code, account_length) > 0 AND regr_syy(area_code, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(area_code, account_length) / sqrt(regr_sxx(area_code, account_length) * regr_syy(area_code, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'area_code' AS col_b, regr_count(area_code, area_code) AS n, CASE WHEN regr_count(area_code, area_code) >= 2 AND regr_sxx(area_code, area_code) > 0 AND regr_syy(area_code, area_code) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'vmail_message' AS col_b, regr_count(vmail_message, area_code) AS n, CASE WHEN regr_count(vmail_message, area_code) >= 2 AND regr_sxx(vmail_message, area_code) > 0 AND regr_syy(vmail_message, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vmail_message, area_code) / sqrt(regr_sxx(vmail_message, area_code) * regr_syy(vmail_message, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'day_mins' AS col_b, regr_count(day_mins, area_code) AS n, CASE WHEN regr_count(day_mins, area_code) >= 2 AND regr_sxx(day_mins, area_code) > 0 AND regr_syy(day_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, area_code) / sqrt(regr_sxx(day_mins, area_code) * regr_syy(day_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'day_calls' AS col_b, regr_count(day_calls, area_code) AS n, CASE WHEN regr_count(day_calls, area_code) >= 2 AND regr_sxx(day_calls, area_code) > 0 AND regr_syy(day_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, area_code) / sqrt(regr_sxx(day_calls, area_code) * regr_syy(day_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, area_code) AS n, CASE WHEN regr_count(day_charge, area_code) >= 2 AND regr_sxx(day_charge, area_code) > 0 AND regr_syy(day_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, area_code) / sqrt(regr_sxx(day_charge, area_code) * regr_syy(day_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, area_code) AS n, CASE WHEN regr_count(eve_mins, area_code) >= 2 AND regr_sxx(eve_mins, area_code) > 0 AND regr_syy(eve_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, area_code) / sqrt(regr_sxx(eve_mins, area_code) * regr_syy(eve_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, area_code) AS n, CASE WHEN regr_count(eve_calls, area_code) >= 2 AND regr_sxx(eve_calls, area_code) > 0 AND regr_syy(eve_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, area_code) / sqrt(regr_sxx(eve_calls, area_code) * regr_syy(eve_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, area_code) AS n, CASE WHEN regr_count(eve_charge, area_code) >= 2 AND regr_sxx(eve_charge, area_code) > 0 AND regr_syy(eve_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, area_code) / sqrt(regr_sxx(eve_charge, area_code) * regr_syy(eve_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, area_code) AS n, CASE WHEN regr_count(night_mins, area_code) >= 2 AND regr_sxx(night_mins, area_code) > 0 AND regr_syy(night_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, area_code) / sqrt(regr_sxx(night_mins, area_code) * regr_syy(night_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, area_code) AS n, CASE WHEN regr_count(night_calls, area_code) >= 2 AND regr_sxx(night_calls, area_code) > 0 AND regr_syy(night_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, area_code) / sqrt(regr_sxx(night_calls, area_code) * regr_syy(night_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, area_code) AS n, CASE WHEN regr_count(night_charge, area_code) >= 2 AND regr_sxx(night_charge, area_code) > 0 AND regr_syy(night_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, area_code) / sqrt(regr_sxx(night_charge, area_code) * regr_syy(night_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, area_code) AS n, CASE WHEN regr_count(intl_mins, area_code) >= 2 AND regr_sxx(intl_mins, area_code) > 0 AND regr_syy(intl_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, area_code) / sqrt(regr_sxx(intl_mins, area_code) * regr_syy(intl_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, area_code) AS n, CASE WHEN regr_count(intl_calls, area_code) >= 2 AND regr_sxx(intl_calls, area_code) > 0 AND regr_syy(intl_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, area_code) / sqrt(regr_sxx(intl_calls, area_code) * regr_syy(intl_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, area_code) AS n, CASE WHEN regr_count(intl_charge, area_code) >= 2 AND regr_sxx(intl_charge, area_code) > 0 AND regr_syy(intl_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, area_code) / sqrt(regr_sxx(intl_charge, area_code) * regr_syy(intl_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'area_code' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, area_code) AS n, CASE WHEN regr_count(custserv_calls, area_code) >= 2 AND regr_sxx(custserv_calls, area_code) > 0 AND regr_syy(custserv_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, area_code) / sqrt(regr_sxx(custserv_calls, area_code) * regr_syy(custserv_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'account_length' AS col_b, regr_count(vmail_message, account_length) AS n, CASE WHEN regr_count(vmail_message, account_length) >= 2 AND regr_sxx(vmail_message, account_length) > 0 AND regr_syy(vmail_message, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vmail_message, account_length) / sqrt(regr_sxx(vmail_message, account_length) * regr_syy(vmail_message, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'area_code' AS col_b, regr_count(vmail_message, area_code) AS n, CASE WHEN regr_count(vmail_message, area_code) >= 2 AND regr_sxx(vmail_message, area_code) > 0 AND regr_syy(vmail_message, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vmail_message, area_code) / sqrt(regr_sxx(vmail_message, area_code) * regr_syy(vmail_message, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'vmail_message' AS col_b, regr_count(vmail_message, vmail_message) AS n, CASE WHEN regr_count(vmail_message, vmail_message) >= 2 AND regr_sxx(vmail_message, vmail_message) > 0 AND regr_syy(vmail_message, vmail_message) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'day_mins' AS col_b, regr_count(day_mins, vmail_message) AS n, CASE WHEN regr_count(day_mins, vmail_message) >= 2 AND regr_sxx(day_mins, vmail_message) > 0 AND regr_syy(day_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, vmail_message) / sqrt(regr_sxx(day_mins, vmail_message) * regr_syy(day_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'day_calls' AS col_b, regr_count(day_calls, vmail_message) AS n, CASE WHEN regr_count(day_calls, vmail_message) >= 2 AND regr_sxx(day_calls, vmail_message) > 0 AND regr_syy(day_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, vmail_message) / sqrt(regr_sxx(day_calls, vmail_message) * regr_syy(day_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, vmail_message) AS n, CASE WHEN regr_count(day_charge, vmail_message) >= 2 AND regr_sxx(day_charge, vmail_message) > 0 AND regr_syy(day_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, vmail_message) / sqrt(regr_sxx(day_charge, vmail_message) * regr_syy(day_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, vmail_message) AS n, CASE WHEN regr_count(eve_mins, vmail_message) >= 2 AND regr_sxx(eve_mins, vmail_message) > 0 AND regr_syy(eve_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, vmail_message) / sqrt(regr_sxx(eve_mins, vmail_message) * regr_syy(eve_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, vmail_message) AS n, CASE WHEN regr_count(eve_calls, vmail_message) >= 2 AND regr_sxx(eve_calls, vmail_message) > 0 AND regr_syy(eve_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, vmail_message) / sqrt(regr_sxx(eve_calls, vmail_message) * regr_syy(eve_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, vmail_message) AS n, CASE WHEN regr_count(eve_charge, vmail_message) >= 2 AND regr_sxx(eve_charge, vmail_message) > 0 AND regr_syy(eve_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, vmail_message) / sqrt(regr_sxx(eve_charge, vmail_message) * regr_syy(eve_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, vmail_message) AS n, CASE WHEN regr_count(night_mins, vmail_message) >= 2 AND regr_sxx(night_mins, vmail_message) > 0 AND regr_syy(night_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, vmail_message) / sqrt(regr_sxx(night_mins, vmail_message) * regr_syy(night_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, vmail_message) AS n, CASE WHEN regr_count(night_calls, vmail_message) >= 2 AND regr_sxx(night_calls, vmail_message) > 0 AND regr_syy(night_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, vmail_message) / sqrt(regr_sxx(night_calls, vmail_message) * regr_syy(night_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, vmail_message) AS n, CASE WHEN regr_count(night_charge, vmail_message) >= 2 AND regr_sxx(night_charge, vmail_message) > 0 AND regr_syy(night_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, vmail_message) / sqrt(regr_sxx(night_charge, vmail_message) * regr_syy(night_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, vmail_message) AS n, CASE WHEN regr_count(intl_mins, vmail_message) >= 2 AND regr_sxx(intl_mins, vmail_message) > 0 AND regr_syy(intl_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, vmail_message) / sqrt(regr_sxx(intl_mins, vmail_message) * regr_syy(intl_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, vmail_message) AS n, CASE WHEN regr_count(intl_calls, vmail_message) >= 2 AND regr_sxx(intl_calls, vmail_message) > 0 AND regr_syy(intl_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, vmail_message) / sqrt(regr_sxx(intl_calls, vmail_message) * regr_syy(intl_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, vmail_message) AS n, CASE WHEN regr_count(intl_charge, vmail_message) >= 2 AND regr_sxx(intl_charge, vmail_message) > 0 AND regr_syy(intl_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, vmail_message) / sqrt(regr_sxx(intl_charge, vmail_message) * regr_syy(intl_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'vmail_message' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, vmail_message) AS n, CASE WHEN regr_count(custserv_calls, vmail_message) >= 2 AND regr_sxx(custserv_calls, vmail_message) > 0 AND regr_syy(custserv_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, vmail_message) / sqrt(regr_sxx(custserv_calls, vmail_message) * regr_syy(custserv_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'account_length' AS col_b, regr_count(day_mins, account_length) AS n, CASE WHEN regr_count(day_mins, account_length) >= 2 AND regr_sxx(day_mins, account_length) > 0 AND regr_syy(day_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, account_length) / sqrt(regr_sxx(day_mins, account_length) * regr_syy(day_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'area_code' AS col_b, regr_count(day_mins, area_code) AS n, CASE WHEN regr_count(day_mins, area_code) >= 2 AND regr_sxx(day_mins, area_code) > 0 AND regr_syy(day_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, area_code) / sqrt(regr_sxx(day_mins, area_code) * regr_syy(day_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'vmail_message' AS col_b, regr_count(day_mins, vmail_message) AS n, CASE WHEN regr_count(day_mins, vmail_message) >= 2 AND regr_sxx(day_mins, vmail_message) > 0 AND regr_syy(day_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_mins, vmail_message) / sqrt(regr_sxx(day_mins, vmail_message) * regr_syy(day_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'day_mins' AS col_b, regr_count(day_mins, day_mins) AS n, CASE WHEN regr_count(day_mins, day_mins) >= 2 AND regr_sxx(day_mins, day_mins) > 0 AND regr_syy(day_mins, day_mins) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'day_calls' AS col_b, regr_count(day_calls, day_mins) AS n, CASE WHEN regr_count(day_calls, day_mins) >= 2 AND regr_sxx(day_calls, day_mins) > 0 AND regr_syy(day_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, day_mins) / sqrt(regr_sxx(day_calls, day_mins) * regr_syy(day_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, day_mins) AS n, CASE WHEN regr_count(day_charge, day_mins) >= 2 AND regr_sxx(day_charge, day_mins) > 0 AND regr_syy(day_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, day_mins) / sqrt(regr_sxx(day_charge, day_mins) * regr_syy(day_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, day_mins) AS n, CASE WHEN regr_count(eve_mins, day_mins) >= 2 AND regr_sxx(eve_mins, day_mins) > 0 AND regr_syy(eve_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_mins) / sqrt(regr_sxx(eve_mins, day_mins) * regr_syy(eve_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, day_mins) AS n, CASE WHEN regr_count(eve_calls, day_mins) >= 2 AND regr_sxx(eve_calls, day_mins) > 0 AND regr_syy(eve_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_mins) / sqrt(regr_sxx(eve_calls, day_mins) * regr_syy(eve_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, day_mins) AS n, CASE WHEN regr_count(eve_charge, day_mins) >= 2 AND regr_sxx(eve_charge, day_mins) > 0 AND regr_syy(eve_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_mins) / sqrt(regr_sxx(eve_charge, day_mins) * regr_syy(eve_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, day_mins) AS n, CASE WHEN regr_count(night_mins, day_mins) >= 2 AND regr_sxx(night_mins, day_mins) > 0 AND regr_syy(night_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_mins) / sqrt(regr_sxx(night_mins, day_mins) * regr_syy(night_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, day_mins) AS n, CASE WHEN regr_count(night_calls, day_mins) >= 2 AND regr_sxx(night_calls, day_mins) > 0 AND regr_syy(night_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_mins) / sqrt(regr_sxx(night_calls, day_mins) * regr_syy(night_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, day_mins) AS n, CASE WHEN regr_count(night_charge, day_mins) >= 2 AND regr_sxx(night_charge, day_mins) > 0 AND regr_syy(night_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_mins) / sqrt(regr_sxx(night_charge, day_mins) * regr_syy(night_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, day_mins) AS n, CASE WHEN regr_count(intl_mins, day_mins) >= 2 AND regr_sxx(intl_mins, day_mins) > 0 AND regr_syy(intl_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_mins) / sqrt(regr_sxx(intl_mins, day_mins) * regr_syy(intl_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, day_mins) AS n, CASE WHEN regr_count(intl_calls, day_mins) >= 2 AND regr_sxx(intl_calls, day_mins) > 0 AND regr_syy(intl_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_mins) / sqrt(regr_sxx(intl_calls, day_mins) * regr_syy(intl_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, day_mins) AS n, CASE WHEN regr_count(intl_charge, day_mins) >= 2 AND regr_sxx(intl_charge, day_mins) > 0 AND regr_syy(intl_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_mins) / sqrt(regr_sxx(intl_charge, day_mins) * regr_syy(intl_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_mins' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, day_mins) AS n, CASE WHEN regr_count(custserv_calls, day_mins) >= 2 AND regr_sxx(custserv_calls, day_mins) > 0 AND regr_syy(custserv_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_mins) / sqrt(regr_sxx(custserv_calls, day_mins) * regr_syy(custserv_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'account_length' AS col_b, regr_count(day_calls, account_length) AS n, CASE WHEN regr_count(day_calls, account_length) >= 2 AND regr_sxx(day_calls, account_length) > 0 AND regr_syy(day_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, account_length) / sqrt(regr_sxx(day_calls, account_length) * regr_syy(day_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'area_code' AS col_b, regr_count(day_calls, area_code) AS n, CASE WHEN regr_count(day_calls, area_code) >= 2 AND regr_sxx(day_calls, area_code) > 0 AND regr_syy(day_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, area_code) / sqrt(regr_sxx(day_calls, area_code) * regr_syy(day_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'vmail_message' AS col_b, regr_count(day_calls, vmail_message) AS n, CASE WHEN regr_count(day_calls, vmail_message) >= 2 AND regr_sxx(day_calls, vmail_message) > 0 AND regr_syy(day_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, vmail_message) / sqrt(regr_sxx(day_calls, vmail_message) * regr_syy(day_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'day_mins' AS col_b, regr_count(day_calls, day_mins) AS n, CASE WHEN regr_count(day_calls, day_mins) >= 2 AND regr_sxx(day_calls, day_mins) > 0 AND regr_syy(day_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_calls, day_mins) / sqrt(regr_sxx(day_calls, day_mins) * regr_syy(day_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'day_calls' AS col_b, regr_count(day_calls, day_calls) AS n, CASE WHEN regr_count(day_calls, day_calls) >= 2 AND regr_sxx(day_calls, day_calls) > 0 AND regr_syy(day_calls, day_calls) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, day_calls) AS n, CASE WHEN regr_count(day_charge, day_calls) >= 2 AND regr_sxx(day_charge, day_calls) > 0 AND regr_syy(day_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, day_calls) / sqrt(regr_sxx(day_charge, day_calls) * regr_syy(day_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, day_calls) AS n, CASE WHEN regr_count(eve_mins, day_calls) >= 2 AND regr_sxx(eve_mins, day_calls) > 0 AND regr_syy(eve_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_calls) / sqrt(regr_sxx(eve_mins, day_calls) * regr_syy(eve_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, day_calls) AS n, CASE WHEN regr_count(eve_calls, day_calls) >= 2 AND regr_sxx(eve_calls, day_calls) > 0 AND regr_syy(eve_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_calls) / sqrt(regr_sxx(eve_calls, day_calls) * regr_syy(eve_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, day_calls) AS n, CASE WHEN regr_count(eve_charge, day_calls) >= 2 AND regr_sxx(eve_charge, day_calls) > 0 AND regr_syy(eve_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_calls) / sqrt(regr_sxx(eve_charge, day_calls) * regr_syy(eve_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, day_calls) AS n, CASE WHEN regr_count(night_mins, day_calls) >= 2 AND regr_sxx(night_mins, day_calls) > 0 AND regr_syy(night_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_calls) / sqrt(regr_sxx(night_mins, day_calls) * regr_syy(night_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, day_calls) AS n, CASE WHEN regr_count(night_calls, day_calls) >= 2 AND regr_sxx(night_calls, day_calls) > 0 AND regr_syy(night_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_calls) / sqrt(regr_sxx(night_calls, day_calls) * regr_syy(night_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, day_calls) AS n, CASE WHEN regr_count(night_charge, day_calls) >= 2 AND regr_sxx(night_charge, day_calls) > 0 AND regr_syy(night_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_calls) / sqrt(regr_sxx(night_charge, day_calls) * regr_syy(night_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, day_calls) AS n, CASE WHEN regr_count(intl_mins, day_calls) >= 2 AND regr_sxx(intl_mins, day_calls) > 0 AND regr_syy(intl_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_calls) / sqrt(regr_sxx(intl_mins, day_calls) * regr_syy(intl_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, day_calls) AS n, CASE WHEN regr_count(intl_calls, day_calls) >= 2 AND regr_sxx(intl_calls, day_calls) > 0 AND regr_syy(intl_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_calls) / sqrt(regr_sxx(intl_calls, day_calls) * regr_syy(intl_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, day_calls) AS n, CASE WHEN regr_count(intl_charge, day_calls) >= 2 AND regr_sxx(intl_charge, day_calls) > 0 AND regr_syy(intl_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_calls) / sqrt(regr_sxx(intl_charge, day_calls) * regr_syy(intl_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_calls' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, day_calls) AS n, CASE WHEN regr_count(custserv_calls, day_calls) >= 2 AND regr_sxx(custserv_calls, day_calls) > 0 AND regr_syy(custserv_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_calls) / sqrt(regr_sxx(custserv_calls, day_calls) * regr_syy(custserv_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'account_length' AS col_b, regr_count(day_charge, account_length) AS n, CASE WHEN regr_count(day_charge, account_length) >= 2 AND regr_sxx(day_charge, account_length) > 0 AND regr_syy(day_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, account_length) / sqrt(regr_sxx(day_charge, account_length) * regr_syy(day_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'area_code' AS col_b, regr_count(day_charge, area_code) AS n, CASE WHEN regr_count(day_charge, area_code) >= 2 AND regr_sxx(day_charge, area_code) > 0 AND regr_syy(day_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, area_code) / sqrt(regr_sxx(day_charge, area_code) * regr_syy(day_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'vmail_message' AS col_b, regr_count(day_charge, vmail_message) AS n, CASE WHEN regr_count(day_charge, vmail_message) >= 2 AND regr_sxx(day_charge, vmail_message) > 0 AND regr_syy(day_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, vmail_message) / sqrt(regr_sxx(day_charge, vmail_message) * regr_syy(day_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'day_mins' AS col_b, regr_count(day_charge, day_mins) AS n, CASE WHEN regr_count(day_charge, day_mins) >= 2 AND regr_sxx(day_charge, day_mins) > 0 AND regr_syy(day_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, day_mins) / sqrt(regr_sxx(day_charge, day_mins) * regr_syy(day_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'day_calls' AS col_b, regr_count(day_charge, day_calls) AS n, CASE WHEN regr_count(day_charge, day_calls) >= 2 AND regr_sxx(day_charge, day_calls) > 0 AND regr_syy(day_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(day_charge, day_calls) / sqrt(regr_sxx(day_charge, day_calls) * regr_syy(day_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'day_charge' AS col_b, regr_count(day_charge, day_charge) AS n, CASE WHEN regr_count(day_charge, day_charge) >= 2 AND regr_sxx(day_charge, day_charge) > 0 AND regr_syy(day_charge, day_charge) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, day_charge) AS n, CASE WHEN regr_count(eve_mins, day_charge) >= 2 AND regr_sxx(eve_mins, day_charge) > 0 AND regr_syy(eve_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_charge) / sqrt(regr_sxx(eve_mins, day_charge) * regr_syy(eve_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, day_charge) AS n, CASE WHEN regr_count(eve_calls, day_charge) >= 2 AND regr_sxx(eve_calls, day_charge) > 0 AND regr_syy(eve_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_charge) / sqrt(regr_sxx(eve_calls, day_charge) * regr_syy(eve_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, day_charge) AS n, CASE WHEN regr_count(eve_charge, day_charge) >= 2 AND regr_sxx(eve_charge, day_charge) > 0 AND regr_syy(eve_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_charge) / sqrt(regr_sxx(eve_charge, day_charge) * regr_syy(eve_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, day_charge) AS n, CASE WHEN regr_count(night_mins, day_charge) >= 2 AND regr_sxx(night_mins, day_charge) > 0 AND regr_syy(night_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_charge) / sqrt(regr_sxx(night_mins, day_charge) * regr_syy(night_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, day_charge) AS n, CASE WHEN regr_count(night_calls, day_charge) >= 2 AND regr_sxx(night_calls, day_charge) > 0 AND regr_syy(night_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_charge) / sqrt(regr_sxx(night_calls, day_charge) * regr_syy(night_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, day_charge) AS n, CASE WHEN regr_count(night_charge, day_charge) >= 2 AND regr_sxx(night_charge, day_charge) > 0 AND regr_syy(night_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_charge) / sqrt(regr_sxx(night_charge, day_charge) * regr_syy(night_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, day_charge) AS n, CASE WHEN regr_count(intl_mins, day_charge) >= 2 AND regr_sxx(intl_mins, day_charge) > 0 AND regr_syy(intl_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_charge) / sqrt(regr_sxx(intl_mins, day_charge) * regr_syy(intl_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, day_charge) AS n, CASE WHEN regr_count(intl_calls, day_charge) >= 2 AND regr_sxx(intl_calls, day_charge) > 0 AND regr_syy(intl_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_charge) / sqrt(regr_sxx(intl_calls, day_charge) * regr_syy(intl_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, day_charge) AS n, CASE WHEN regr_count(intl_charge, day_charge) >= 2 AND regr_sxx(intl_charge, day_charge) > 0 AND regr_syy(intl_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_charge) / sqrt(regr_sxx(intl_charge, day_charge) * regr_syy(intl_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'day_charge' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, day_charge) AS n, CASE WHEN regr_count(custserv_calls, day_charge) >= 2 AND regr_sxx(custserv_calls, day_charge) > 0 AND regr_syy(custserv_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_charge) / sqrt(regr_sxx(custserv_calls, day_charge) * regr_syy(custserv_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'account_length' AS col_b, regr_count(eve_mins, account_length) AS n, CASE WHEN regr_count(eve_mins, account_length) >= 2 AND regr_sxx(eve_mins, account_length) > 0 AND regr_syy(eve_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, account_length) / sqrt(regr_sxx(eve_mins, account_length) * regr_syy(eve_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'area_code' AS col_b, regr_count(eve_mins, area_code) AS n, CASE WHEN regr_count(eve_mins, area_code) >= 2 AND regr_sxx(eve_mins, area_code) > 0 AND regr_syy(eve_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, area_code) / sqrt(regr_sxx(eve_mins, area_code) * regr_syy(eve_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'vmail_message' AS col_b, regr_count(eve_mins, vmail_message) AS n, CASE WHEN regr_count(eve_mins, vmail_message) >= 2 AND regr_sxx(eve_mins, vmail_message) > 0 AND regr_syy(eve_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, vmail_message) / sqrt(regr_sxx(eve_mins, vmail_message) * regr_syy(eve_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'day_mins' AS col_b, regr_count(eve_mins, day_mins) AS n, CASE WHEN regr_count(eve_mins, day_mins) >= 2 AND regr_sxx(eve_mins, day_mins) > 0 AND regr_syy(eve_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_mins) / sqrt(regr_sxx(eve_mins, day_mins) * regr_syy(eve_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'day_calls' AS col_b, regr_count(eve_mins, day_calls) AS n, CASE WHEN regr_count(eve_mins, day_calls) >= 2 AND regr_sxx(eve_mins, day_calls) > 0 AND regr_syy(eve_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_calls) / sqrt(regr_sxx(eve_mins, day_calls) * regr_syy(eve_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'day_charge' AS col_b, regr_count(eve_mins, day_charge) AS n, CASE WHEN regr_count(eve_mins, day_charge) >= 2 AND regr_sxx(eve_mins, day_charge) > 0 AND regr_syy(eve_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_mins, day_charge) / sqrt(regr_sxx(eve_mins, day_charge) * regr_syy(eve_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'eve_mins' AS col_b, regr_count(eve_mins, eve_mins) AS n, CASE WHEN regr_count(eve_mins, eve_mins) >= 2 AND regr_sxx(eve_mins, eve_mins) > 0 AND regr_syy(eve_mins, eve_mins) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, eve_mins) AS n, CASE WHEN regr_count(eve_calls, eve_mins) >= 2 AND regr_sxx(eve_calls, eve_mins) > 0 AND regr_syy(eve_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, eve_mins) / sqrt(regr_sxx(eve_calls, eve_mins) * regr_syy(eve_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, eve_mins) AS n, CASE WHEN regr_count(eve_charge, eve_mins) >= 2 AND regr_sxx(eve_charge, eve_mins) > 0 AND regr_syy(eve_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, eve_mins) / sqrt(regr_sxx(eve_charge, eve_mins) * regr_syy(eve_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, eve_mins) AS n, CASE WHEN regr_count(night_mins, eve_mins) >= 2 AND regr_sxx(night_mins, eve_mins) > 0 AND regr_syy(night_mins, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_mins) / sqrt(regr_sxx(night_mins, eve_mins) * regr_syy(night_mins, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, eve_mins) AS n, CASE WHEN regr_count(night_calls, eve_mins) >= 2 AND regr_sxx(night_calls, eve_mins) > 0 AND regr_syy(night_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_mins) / sqrt(regr_sxx(night_calls, eve_mins) * regr_syy(night_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, eve_mins) AS n, CASE WHEN regr_count(night_charge, eve_mins) >= 2 AND regr_sxx(night_charge, eve_mins) > 0 AND regr_syy(night_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_mins) / sqrt(regr_sxx(night_charge, eve_mins) * regr_syy(night_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, eve_mins) AS n, CASE WHEN regr_count(intl_mins, eve_mins) >= 2 AND regr_sxx(intl_mins, eve_mins) > 0 AND regr_syy(intl_mins, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_mins) / sqrt(regr_sxx(intl_mins, eve_mins) * regr_syy(intl_mins, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, eve_mins) AS n, CASE WHEN regr_count(intl_calls, eve_mins) >= 2 AND regr_sxx(intl_calls, eve_mins) > 0 AND regr_syy(intl_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_mins) / sqrt(regr_sxx(intl_calls, eve_mins) * regr_syy(intl_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, eve_mins) AS n, CASE WHEN regr_count(intl_charge, eve_mins) >= 2 AND regr_sxx(intl_charge, eve_mins) > 0 AND regr_syy(intl_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_mins) / sqrt(regr_sxx(intl_charge, eve_mins) * regr_syy(intl_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_mins' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, eve_mins) AS n, CASE WHEN regr_count(custserv_calls, eve_mins) >= 2 AND regr_sxx(custserv_calls, eve_mins) > 0 AND regr_syy(custserv_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_mins) / sqrt(regr_sxx(custserv_calls, eve_mins) * regr_syy(custserv_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'account_length' AS col_b, regr_count(eve_calls, account_length) AS n, CASE WHEN regr_count(eve_calls, account_length) >= 2 AND regr_sxx(eve_calls, account_length) > 0 AND regr_syy(eve_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, account_length) / sqrt(regr_sxx(eve_calls, account_length) * regr_syy(eve_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'area_code' AS col_b, regr_count(eve_calls, area_code) AS n, CASE WHEN regr_count(eve_calls, area_code) >= 2 AND regr_sxx(eve_calls, area_code) > 0 AND regr_syy(eve_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, area_code) / sqrt(regr_sxx(eve_calls, area_code) * regr_syy(eve_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'vmail_message' AS col_b, regr_count(eve_calls, vmail_message) AS n, CASE WHEN regr_count(eve_calls, vmail_message) >= 2 AND regr_sxx(eve_calls, vmail_message) > 0 AND regr_syy(eve_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, vmail_message) / sqrt(regr_sxx(eve_calls, vmail_message) * regr_syy(eve_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'day_mins' AS col_b, regr_count(eve_calls, day_mins) AS n, CASE WHEN regr_count(eve_calls, day_mins) >= 2 AND regr_sxx(eve_calls, day_mins) > 0 AND regr_syy(eve_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_mins) / sqrt(regr_sxx(eve_calls, day_mins) * regr_syy(eve_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'day_calls' AS col_b, regr_count(eve_calls, day_calls) AS n, CASE WHEN regr_count(eve_calls, day_calls) >= 2 AND regr_sxx(eve_calls, day_calls) > 0 AND regr_syy(eve_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_calls) / sqrt(regr_sxx(eve_calls, day_calls) * regr_syy(eve_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'day_charge' AS col_b, regr_count(eve_calls, day_charge) AS n, CASE WHEN regr_count(eve_calls, day_charge) >= 2 AND regr_sxx(eve_calls, day_charge) > 0 AND regr_syy(eve_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, day_charge) / sqrt(regr_sxx(eve_calls, day_charge) * regr_syy(eve_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'eve_mins' AS col_b, regr_count(eve_calls, eve_mins) AS n, CASE WHEN regr_count(eve_calls, eve_mins) >= 2 AND regr_sxx(eve_calls, eve_mins) > 0 AND regr_syy(eve_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_calls, eve_mins) / sqrt(regr_sxx(eve_calls, eve_mins) * regr_syy(eve_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'eve_calls' AS col_b, regr_count(eve_calls, eve_calls) AS n, CASE WHEN regr_count(eve_calls, eve_calls) >= 2 AND regr_sxx(eve_calls, eve_calls) > 0 AND regr_syy(eve_calls, eve_calls) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, eve_calls) AS n, CASE WHEN regr_count(eve_charge, eve_calls) >= 2 AND regr_sxx(eve_charge, eve_calls) > 0 AND regr_syy(eve_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, eve_calls) / sqrt(regr_sxx(eve_charge, eve_calls) * regr_syy(eve_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, eve_calls) AS n, CASE WHEN regr_count(night_mins, eve_calls) >= 2 AND regr_sxx(night_mins, eve_calls) > 0 AND regr_syy(night_mins, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_calls) / sqrt(regr_sxx(night_mins, eve_calls) * regr_syy(night_mins, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, eve_calls) AS n, CASE WHEN regr_count(night_calls, eve_calls) >= 2 AND regr_sxx(night_calls, eve_calls) > 0 AND regr_syy(night_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_calls) / sqrt(regr_sxx(night_calls, eve_calls) * regr_syy(night_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, eve_calls) AS n, CASE WHEN regr_count(night_charge, eve_calls) >= 2 AND regr_sxx(night_charge, eve_calls) > 0 AND regr_syy(night_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_calls) / sqrt(regr_sxx(night_charge, eve_calls) * regr_syy(night_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, eve_calls) AS n, CASE WHEN regr_count(intl_mins, eve_calls) >= 2 AND regr_sxx(intl_mins, eve_calls) > 0 AND regr_syy(intl_mins, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_calls) / sqrt(regr_sxx(intl_mins, eve_calls) * regr_syy(intl_mins, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, eve_calls) AS n, CASE WHEN regr_count(intl_calls, eve_calls) >= 2 AND regr_sxx(intl_calls, eve_calls) > 0 AND regr_syy(intl_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_calls) / sqrt(regr_sxx(intl_calls, eve_calls) * regr_syy(intl_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, eve_calls) AS n, CASE WHEN regr_count(intl_charge, eve_calls) >= 2 AND regr_sxx(intl_charge, eve_calls) > 0 AND regr_syy(intl_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_calls) / sqrt(regr_sxx(intl_charge, eve_calls) * regr_syy(intl_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_calls' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, eve_calls) AS n, CASE WHEN regr_count(custserv_calls, eve_calls) >= 2 AND regr_sxx(custserv_calls, eve_calls) > 0 AND regr_syy(custserv_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_calls) / sqrt(regr_sxx(custserv_calls, eve_calls) * regr_syy(custserv_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'account_length' AS col_b, regr_count(eve_charge, account_length) AS n, CASE WHEN regr_count(eve_charge, account_length) >= 2 AND regr_sxx(eve_charge, account_length) > 0 AND regr_syy(eve_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, account_length) / sqrt(regr_sxx(eve_charge, account_length) * regr_syy(eve_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'area_code' AS col_b, regr_count(eve_charge, area_code) AS n, CASE WHEN regr_count(eve_charge, area_code) >= 2 AND regr_sxx(eve_charge, area_code) > 0 AND regr_syy(eve_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, area_code) / sqrt(regr_sxx(eve_charge, area_code) * regr_syy(eve_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'vmail_message' AS col_b, regr_count(eve_charge, vmail_message) AS n, CASE WHEN regr_count(eve_charge, vmail_message) >= 2 AND regr_sxx(eve_charge, vmail_message) > 0 AND regr_syy(eve_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, vmail_message) / sqrt(regr_sxx(eve_charge, vmail_message) * regr_syy(eve_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'day_mins' AS col_b, regr_count(eve_charge, day_mins) AS n, CASE WHEN regr_count(eve_charge, day_mins) >= 2 AND regr_sxx(eve_charge, day_mins) > 0 AND regr_syy(eve_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_mins) / sqrt(regr_sxx(eve_charge, day_mins) * regr_syy(eve_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'day_calls' AS col_b, regr_count(eve_charge, day_calls) AS n, CASE WHEN regr_count(eve_charge, day_calls) >= 2 AND regr_sxx(eve_charge, day_calls) > 0 AND regr_syy(eve_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_calls) / sqrt(regr_sxx(eve_charge, day_calls) * regr_syy(eve_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'day_charge' AS col_b, regr_count(eve_charge, day_charge) AS n, CASE WHEN regr_count(eve_charge, day_charge) >= 2 AND regr_sxx(eve_charge, day_charge) > 0 AND regr_syy(eve_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, day_charge) / sqrt(regr_sxx(eve_charge, day_charge) * regr_syy(eve_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'eve_mins' AS col_b, regr_count(eve_charge, eve_mins) AS n, CASE WHEN regr_count(eve_charge, eve_mins) >= 2 AND regr_sxx(eve_charge, eve_mins) > 0 AND regr_syy(eve_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, eve_mins) / sqrt(regr_sxx(eve_charge, eve_mins) * regr_syy(eve_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'eve_calls' AS col_b, regr_count(eve_charge, eve_calls) AS n, CASE WHEN regr_count(eve_charge, eve_calls) >= 2 AND regr_sxx(eve_charge, eve_calls) > 0 AND regr_syy(eve_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(eve_charge, eve_calls) / sqrt(regr_sxx(eve_charge, eve_calls) * regr_syy(eve_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'eve_charge' AS col_b, regr_count(eve_charge, eve_charge) AS n, CASE WHEN regr_count(eve_charge, eve_charge) >= 2 AND regr_sxx(eve_charge, eve_charge) > 0 AND regr_syy(eve_charge, eve_charge) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, eve_charge) AS n, CASE WHEN regr_count(night_mins, eve_charge) >= 2 AND regr_sxx(night_mins, eve_charge) > 0 AND regr_syy(night_mins, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_charge) / sqrt(regr_sxx(night_mins, eve_charge) * regr_syy(night_mins, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, eve_charge) AS n, CASE WHEN regr_count(night_calls, eve_charge) >= 2 AND regr_sxx(night_calls, eve_charge) > 0 AND regr_syy(night_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_charge) / sqrt(regr_sxx(night_calls, eve_charge) * regr_syy(night_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, eve_charge) AS n, CASE WHEN regr_count(night_charge, eve_charge) >= 2 AND regr_sxx(night_charge, eve_charge) > 0 AND regr_syy(night_charge, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_charge) / sqrt(regr_sxx(night_charge, eve_charge) * regr_syy(night_charge, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, eve_charge) AS n, CASE WHEN regr_count(intl_mins, eve_charge) >= 2 AND regr_sxx(intl_mins, eve_charge) > 0 AND regr_syy(intl_mins, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_charge) / sqrt(regr_sxx(intl_mins, eve_charge) * regr_syy(intl_mins, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, eve_charge) AS n, CASE WHEN regr_count(intl_calls, eve_charge) >= 2 AND regr_sxx(intl_calls, eve_charge) > 0 AND regr_syy(intl_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_charge) / sqrt(regr_sxx(intl_calls, eve_charge) * regr_syy(intl_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, eve_charge) AS n, CASE WHEN regr_count(intl_charge, eve_charge) >= 2 AND regr_sxx(intl_charge, eve_charge) > 0 AND regr_syy(intl_charge, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_charge) / sqrt(regr_sxx(intl_charge, eve_charge) * regr_syy(intl_charge, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'eve_charge' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, eve_charge) AS n, CASE WHEN regr_count(custserv_calls, eve_charge) >= 2 AND regr_sxx(custserv_calls, eve_charge) > 0 AND regr_syy(custserv_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_charge) / sqrt(regr_sxx(custserv_calls, eve_charge) * regr_syy(custserv_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'account_length' AS col_b, regr_count(night_mins, account_length) AS n, CASE WHEN regr_count(night_mins, account_length) >= 2 AND regr_sxx(night_mins, account_length) > 0 AND regr_syy(night_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, account_length) / sqrt(regr_sxx(night_mins, account_length) * regr_syy(night_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'area_code' AS col_b, regr_count(night_mins, area_code) AS n, CASE WHEN regr_count(night_mins, area_code) >= 2 AND regr_sxx(night_mins, area_code) > 0 AND regr_syy(night_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, area_code) / sqrt(regr_sxx(night_mins, area_code) * regr_syy(night_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'vmail_message' AS col_b, regr_count(night_mins, vmail_message) AS n, CASE WHEN regr_count(night_mins, vmail_message) >= 2 AND regr_sxx(night_mins, vmail_message) > 0 AND regr_syy(night_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, vmail_message) / sqrt(regr_sxx(night_mins, vmail_message) * regr_syy(night_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'day_mins' AS col_b, regr_count(night_mins, day_mins) AS n, CASE WHEN regr_count(night_mins, day_mins) >= 2 AND regr_sxx(night_mins, day_mins) > 0 AND regr_syy(night_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_mins) / sqrt(regr_sxx(night_mins, day_mins) * regr_syy(night_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'day_calls' AS col_b, regr_count(night_mins, day_calls) AS n, CASE WHEN regr_count(night_mins, day_calls) >= 2 AND regr_sxx(night_mins, day_calls) > 0 AND regr_syy(night_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_calls) / sqrt(regr_sxx(night_mins, day_calls) * regr_syy(night_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'day_charge' AS col_b, regr_count(night_mins, day_charge) AS n, CASE WHEN regr_count(night_mins, day_charge) >= 2 AND regr_sxx(night_mins, day_charge) > 0 AND regr_syy(night_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, day_charge) / sqrt(regr_sxx(night_mins, day_charge) * regr_syy(night_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'eve_mins' AS col_b, regr_count(night_mins, eve_mins) AS n, CASE WHEN regr_count(night_mins, eve_mins) >= 2 AND regr_sxx(night_mins, eve_mins) > 0 AND regr_syy(night_mins, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_mins) / sqrt(regr_sxx(night_mins, eve_mins) * regr_syy(night_mins, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'eve_calls' AS col_b, regr_count(night_mins, eve_calls) AS n, CASE WHEN regr_count(night_mins, eve_calls) >= 2 AND regr_sxx(night_mins, eve_calls) > 0 AND regr_syy(night_mins, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_calls) / sqrt(regr_sxx(night_mins, eve_calls) * regr_syy(night_mins, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'eve_charge' AS col_b, regr_count(night_mins, eve_charge) AS n, CASE WHEN regr_count(night_mins, eve_charge) >= 2 AND regr_sxx(night_mins, eve_charge) > 0 AND regr_syy(night_mins, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_mins, eve_charge) / sqrt(regr_sxx(night_mins, eve_charge) * regr_syy(night_mins, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'night_mins' AS col_b, regr_count(night_mins, night_mins) AS n, CASE WHEN regr_count(night_mins, night_mins) >= 2 AND regr_sxx(night_mins, night_mins) > 0 AND regr_syy(night_mins, night_mins) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, night_mins) AS n, CASE WHEN regr_count(night_calls, night_mins) >= 2 AND regr_sxx(night_calls, night_mins) > 0 AND regr_syy(night_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, night_mins) / sqrt(regr_sxx(night_calls, night_mins) * regr_syy(night_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, night_mins) AS n, CASE WHEN regr_count(night_charge, night_mins) >= 2 AND regr_sxx(night_charge, night_mins) > 0 AND regr_syy(night_charge, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, night_mins) / sqrt(regr_sxx(night_charge, night_mins) * regr_syy(night_charge, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, night_mins) AS n, CASE WHEN regr_count(intl_mins, night_mins) >= 2 AND regr_sxx(intl_mins, night_mins) > 0 AND regr_syy(intl_mins, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_mins) / sqrt(regr_sxx(intl_mins, night_mins) * regr_syy(intl_mins, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, night_mins) AS n, CASE WHEN regr_count(intl_calls, night_mins) >= 2 AND regr_sxx(intl_calls, night_mins) > 0 AND regr_syy(intl_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_mins) / sqrt(regr_sxx(intl_calls, night_mins) * regr_syy(intl_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, night_mins) AS n, CASE WHEN regr_count(intl_charge, night_mins) >= 2 AND regr_sxx(intl_charge, night_mins) > 0 AND regr_syy(intl_charge, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_mins) / sqrt(regr_sxx(intl_charge, night_mins) * regr_syy(intl_charge, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_mins' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, night_mins) AS n, CASE WHEN regr_count(custserv_calls, night_mins) >= 2 AND regr_sxx(custserv_calls, night_mins) > 0 AND regr_syy(custserv_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_mins) / sqrt(regr_sxx(custserv_calls, night_mins) * regr_syy(custserv_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'account_length' AS col_b, regr_count(night_calls, account_length) AS n, CASE WHEN regr_count(night_calls, account_length) >= 2 AND regr_sxx(night_calls, account_length) > 0 AND regr_syy(night_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, account_length) / sqrt(regr_sxx(night_calls, account_length) * regr_syy(night_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'area_code' AS col_b, regr_count(night_calls, area_code) AS n, CASE WHEN regr_count(night_calls, area_code) >= 2 AND regr_sxx(night_calls, area_code) > 0 AND regr_syy(night_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, area_code) / sqrt(regr_sxx(night_calls, area_code) * regr_syy(night_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'vmail_message' AS col_b, regr_count(night_calls, vmail_message) AS n, CASE WHEN regr_count(night_calls, vmail_message) >= 2 AND regr_sxx(night_calls, vmail_message) > 0 AND regr_syy(night_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, vmail_message) / sqrt(regr_sxx(night_calls, vmail_message) * regr_syy(night_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'day_mins' AS col_b, regr_count(night_calls, day_mins) AS n, CASE WHEN regr_count(night_calls, day_mins) >= 2 AND regr_sxx(night_calls, day_mins) > 0 AND regr_syy(night_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_mins) / sqrt(regr_sxx(night_calls, day_mins) * regr_syy(night_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'day_calls' AS col_b, regr_count(night_calls, day_calls) AS n, CASE WHEN regr_count(night_calls, day_calls) >= 2 AND regr_sxx(night_calls, day_calls) > 0 AND regr_syy(night_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_calls) / sqrt(regr_sxx(night_calls, day_calls) * regr_syy(night_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'day_charge' AS col_b, regr_count(night_calls, day_charge) AS n, CASE WHEN regr_count(night_calls, day_charge) >= 2 AND regr_sxx(night_calls, day_charge) > 0 AND regr_syy(night_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, day_charge) / sqrt(regr_sxx(night_calls, day_charge) * regr_syy(night_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'eve_mins' AS col_b, regr_count(night_calls, eve_mins) AS n, CASE WHEN regr_count(night_calls, eve_mins) >= 2 AND regr_sxx(night_calls, eve_mins) > 0 AND regr_syy(night_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_mins) / sqrt(regr_sxx(night_calls, eve_mins) * regr_syy(night_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'eve_calls' AS col_b, regr_count(night_calls, eve_calls) AS n, CASE WHEN regr_count(night_calls, eve_calls) >= 2 AND regr_sxx(night_calls, eve_calls) > 0 AND regr_syy(night_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_calls) / sqrt(regr_sxx(night_calls, eve_calls) * regr_syy(night_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'eve_charge' AS col_b, regr_count(night_calls, eve_charge) AS n, CASE WHEN regr_count(night_calls, eve_charge) >= 2 AND regr_sxx(night_calls, eve_charge) > 0 AND regr_syy(night_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, eve_charge) / sqrt(regr_sxx(night_calls, eve_charge) * regr_syy(night_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'night_mins' AS col_b, regr_count(night_calls, night_mins) AS n, CASE WHEN regr_count(night_calls, night_mins) >= 2 AND regr_sxx(night_calls, night_mins) > 0 AND regr_syy(night_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_calls, night_mins) / sqrt(regr_sxx(night_calls, night_mins) * regr_syy(night_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'night_calls' AS col_b, regr_count(night_calls, night_calls) AS n, CASE WHEN regr_count(night_calls, night_calls) >= 2 AND regr_sxx(night_calls, night_calls) > 0 AND regr_syy(night_calls, night_calls) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, night_calls) AS n, CASE WHEN regr_count(night_charge, night_calls) >= 2 AND regr_sxx(night_charge, night_calls) > 0 AND regr_syy(night_charge, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, night_calls) / sqrt(regr_sxx(night_charge, night_calls) * regr_syy(night_charge, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, night_calls) AS n, CASE WHEN regr_count(intl_mins, night_calls) >= 2 AND regr_sxx(intl_mins, night_calls) > 0 AND regr_syy(intl_mins, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_calls) / sqrt(regr_sxx(intl_mins, night_calls) * regr_syy(intl_mins, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, night_calls) AS n, CASE WHEN regr_count(intl_calls, night_calls) >= 2 AND regr_sxx(intl_calls, night_calls) > 0 AND regr_syy(intl_calls, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_calls) / sqrt(regr_sxx(intl_calls, night_calls) * regr_syy(intl_calls, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, night_calls) AS n, CASE WHEN regr_count(intl_charge, night_calls) >= 2 AND regr_sxx(intl_charge, night_calls) > 0 AND regr_syy(intl_charge, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_calls) / sqrt(regr_sxx(intl_charge, night_calls) * regr_syy(intl_charge, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_calls' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, night_calls) AS n, CASE WHEN regr_count(custserv_calls, night_calls) >= 2 AND regr_sxx(custserv_calls, night_calls) > 0 AND regr_syy(custserv_calls, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_calls) / sqrt(regr_sxx(custserv_calls, night_calls) * regr_syy(custserv_calls, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'account_length' AS col_b, regr_count(night_charge, account_length) AS n, CASE WHEN regr_count(night_charge, account_length) >= 2 AND regr_sxx(night_charge, account_length) > 0 AND regr_syy(night_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, account_length) / sqrt(regr_sxx(night_charge, account_length) * regr_syy(night_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'area_code' AS col_b, regr_count(night_charge, area_code) AS n, CASE WHEN regr_count(night_charge, area_code) >= 2 AND regr_sxx(night_charge, area_code) > 0 AND regr_syy(night_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, area_code) / sqrt(regr_sxx(night_charge, area_code) * regr_syy(night_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'vmail_message' AS col_b, regr_count(night_charge, vmail_message) AS n, CASE WHEN regr_count(night_charge, vmail_message) >= 2 AND regr_sxx(night_charge, vmail_message) > 0 AND regr_syy(night_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, vmail_message) / sqrt(regr_sxx(night_charge, vmail_message) * regr_syy(night_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'day_mins' AS col_b, regr_count(night_charge, day_mins) AS n, CASE WHEN regr_count(night_charge, day_mins) >= 2 AND regr_sxx(night_charge, day_mins) > 0 AND regr_syy(night_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_mins) / sqrt(regr_sxx(night_charge, day_mins) * regr_syy(night_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'day_calls' AS col_b, regr_count(night_charge, day_calls) AS n, CASE WHEN regr_count(night_charge, day_calls) >= 2 AND regr_sxx(night_charge, day_calls) > 0 AND regr_syy(night_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_calls) / sqrt(regr_sxx(night_charge, day_calls) * regr_syy(night_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'day_charge' AS col_b, regr_count(night_charge, day_charge) AS n, CASE WHEN regr_count(night_charge, day_charge) >= 2 AND regr_sxx(night_charge, day_charge) > 0 AND regr_syy(night_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, day_charge) / sqrt(regr_sxx(night_charge, day_charge) * regr_syy(night_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'eve_mins' AS col_b, regr_count(night_charge, eve_mins) AS n, CASE WHEN regr_count(night_charge, eve_mins) >= 2 AND regr_sxx(night_charge, eve_mins) > 0 AND regr_syy(night_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_mins) / sqrt(regr_sxx(night_charge, eve_mins) * regr_syy(night_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'eve_calls' AS col_b, regr_count(night_charge, eve_calls) AS n, CASE WHEN regr_count(night_charge, eve_calls) >= 2 AND regr_sxx(night_charge, eve_calls) > 0 AND regr_syy(night_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_calls) / sqrt(regr_sxx(night_charge, eve_calls) * regr_syy(night_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'eve_charge' AS col_b, regr_count(night_charge, eve_charge) AS n, CASE WHEN regr_count(night_charge, eve_charge) >= 2 AND regr_sxx(night_charge, eve_charge) > 0 AND regr_syy(night_charge, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, eve_charge) / sqrt(regr_sxx(night_charge, eve_charge) * regr_syy(night_charge, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'night_mins' AS col_b, regr_count(night_charge, night_mins) AS n, CASE WHEN regr_count(night_charge, night_mins) >= 2 AND regr_sxx(night_charge, night_mins) > 0 AND regr_syy(night_charge, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, night_mins) / sqrt(regr_sxx(night_charge, night_mins) * regr_syy(night_charge, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'night_calls' AS col_b, regr_count(night_charge, night_calls) AS n, CASE WHEN regr_count(night_charge, night_calls) >= 2 AND regr_sxx(night_charge, night_calls) > 0 AND regr_syy(night_charge, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(night_charge, night_calls) / sqrt(regr_sxx(night_charge, night_calls) * regr_syy(night_charge, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'night_charge' AS col_b, regr_count(night_charge, night_charge) AS n, CASE WHEN regr_count(night_charge, night_charge) >= 2 AND regr_sxx(night_charge, night_charge) > 0 AND regr_syy(night_charge, night_charge) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, night_charge) AS n, CASE WHEN regr_count(intl_mins, night_charge) >= 2 AND regr_sxx(intl_mins, night_charge) > 0 AND regr_syy(intl_mins, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_charge) / sqrt(regr_sxx(intl_mins, night_charge) * regr_syy(intl_mins, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, night_charge) AS n, CASE WHEN regr_count(intl_calls, night_charge) >= 2 AND regr_sxx(intl_calls, night_charge) > 0 AND regr_syy(intl_calls, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_charge) / sqrt(regr_sxx(intl_calls, night_charge) * regr_syy(intl_calls, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, night_charge) AS n, CASE WHEN regr_count(intl_charge, night_charge) >= 2 AND regr_sxx(intl_charge, night_charge) > 0 AND regr_syy(intl_charge, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_charge) / sqrt(regr_sxx(intl_charge, night_charge) * regr_syy(intl_charge, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'night_charge' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, night_charge) AS n, CASE WHEN regr_count(custserv_calls, night_charge) >= 2 AND regr_sxx(custserv_calls, night_charge) > 0 AND regr_syy(custserv_calls, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_charge) / sqrt(regr_sxx(custserv_calls, night_charge) * regr_syy(custserv_calls, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'account_length' AS col_b, regr_count(intl_mins, account_length) AS n, CASE WHEN regr_count(intl_mins, account_length) >= 2 AND regr_sxx(intl_mins, account_length) > 0 AND regr_syy(intl_mins, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, account_length) / sqrt(regr_sxx(intl_mins, account_length) * regr_syy(intl_mins, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'area_code' AS col_b, regr_count(intl_mins, area_code) AS n, CASE WHEN regr_count(intl_mins, area_code) >= 2 AND regr_sxx(intl_mins, area_code) > 0 AND regr_syy(intl_mins, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, area_code) / sqrt(regr_sxx(intl_mins, area_code) * regr_syy(intl_mins, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'vmail_message' AS col_b, regr_count(intl_mins, vmail_message) AS n, CASE WHEN regr_count(intl_mins, vmail_message) >= 2 AND regr_sxx(intl_mins, vmail_message) > 0 AND regr_syy(intl_mins, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, vmail_message) / sqrt(regr_sxx(intl_mins, vmail_message) * regr_syy(intl_mins, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'day_mins' AS col_b, regr_count(intl_mins, day_mins) AS n, CASE WHEN regr_count(intl_mins, day_mins) >= 2 AND regr_sxx(intl_mins, day_mins) > 0 AND regr_syy(intl_mins, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_mins) / sqrt(regr_sxx(intl_mins, day_mins) * regr_syy(intl_mins, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'day_calls' AS col_b, regr_count(intl_mins, day_calls) AS n, CASE WHEN regr_count(intl_mins, day_calls) >= 2 AND regr_sxx(intl_mins, day_calls) > 0 AND regr_syy(intl_mins, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_calls) / sqrt(regr_sxx(intl_mins, day_calls) * regr_syy(intl_mins, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'day_charge' AS col_b, regr_count(intl_mins, day_charge) AS n, CASE WHEN regr_count(intl_mins, day_charge) >= 2 AND regr_sxx(intl_mins, day_charge) > 0 AND regr_syy(intl_mins, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, day_charge) / sqrt(regr_sxx(intl_mins, day_charge) * regr_syy(intl_mins, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'eve_mins' AS col_b, regr_count(intl_mins, eve_mins) AS n, CASE WHEN regr_count(intl_mins, eve_mins) >= 2 AND regr_sxx(intl_mins, eve_mins) > 0 AND regr_syy(intl_mins, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_mins) / sqrt(regr_sxx(intl_mins, eve_mins) * regr_syy(intl_mins, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'eve_calls' AS col_b, regr_count(intl_mins, eve_calls) AS n, CASE WHEN regr_count(intl_mins, eve_calls) >= 2 AND regr_sxx(intl_mins, eve_calls) > 0 AND regr_syy(intl_mins, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_calls) / sqrt(regr_sxx(intl_mins, eve_calls) * regr_syy(intl_mins, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'eve_charge' AS col_b, regr_count(intl_mins, eve_charge) AS n, CASE WHEN regr_count(intl_mins, eve_charge) >= 2 AND regr_sxx(intl_mins, eve_charge) > 0 AND regr_syy(intl_mins, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, eve_charge) / sqrt(regr_sxx(intl_mins, eve_charge) * regr_syy(intl_mins, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'night_mins' AS col_b, regr_count(intl_mins, night_mins) AS n, CASE WHEN regr_count(intl_mins, night_mins) >= 2 AND regr_sxx(intl_mins, night_mins) > 0 AND regr_syy(intl_mins, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_mins) / sqrt(regr_sxx(intl_mins, night_mins) * regr_syy(intl_mins, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'night_calls' AS col_b, regr_count(intl_mins, night_calls) AS n, CASE WHEN regr_count(intl_mins, night_calls) >= 2 AND regr_sxx(intl_mins, night_calls) > 0 AND regr_syy(intl_mins, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_calls) / sqrt(regr_sxx(intl_mins, night_calls) * regr_syy(intl_mins, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'night_charge' AS col_b, regr_count(intl_mins, night_charge) AS n, CASE WHEN regr_count(intl_mins, night_charge) >= 2 AND regr_sxx(intl_mins, night_charge) > 0 AND regr_syy(intl_mins, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_mins, night_charge) / sqrt(regr_sxx(intl_mins, night_charge) * regr_syy(intl_mins, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'intl_mins' AS col_b, regr_count(intl_mins, intl_mins) AS n, CASE WHEN regr_count(intl_mins, intl_mins) >= 2 AND regr_sxx(intl_mins, intl_mins) > 0 AND regr_syy(intl_mins, intl_mins) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, intl_mins) AS n, CASE WHEN regr_count(intl_calls, intl_mins) >= 2 AND regr_sxx(intl_calls, intl_mins) > 0 AND regr_syy(intl_calls, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, intl_mins) / sqrt(regr_sxx(intl_calls, intl_mins) * regr_syy(intl_calls, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, intl_mins) AS n, CASE WHEN regr_count(intl_charge, intl_mins) >= 2 AND regr_sxx(intl_charge, intl_mins) > 0 AND regr_syy(intl_charge, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, intl_mins) / sqrt(regr_sxx(intl_charge, intl_mins) * regr_syy(intl_charge, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_mins' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, intl_mins) AS n, CASE WHEN regr_count(custserv_calls, intl_mins) >= 2 AND regr_sxx(custserv_calls, intl_mins) > 0 AND regr_syy(custserv_calls, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_mins) / sqrt(regr_sxx(custserv_calls, intl_mins) * regr_syy(custserv_calls, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'account_length' AS col_b, regr_count(intl_calls, account_length) AS n, CASE WHEN regr_count(intl_calls, account_length) >= 2 AND regr_sxx(intl_calls, account_length) > 0 AND regr_syy(intl_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, account_length) / sqrt(regr_sxx(intl_calls, account_length) * regr_syy(intl_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'area_code' AS col_b, regr_count(intl_calls, area_code) AS n, CASE WHEN regr_count(intl_calls, area_code) >= 2 AND regr_sxx(intl_calls, area_code) > 0 AND regr_syy(intl_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, area_code) / sqrt(regr_sxx(intl_calls, area_code) * regr_syy(intl_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'vmail_message' AS col_b, regr_count(intl_calls, vmail_message) AS n, CASE WHEN regr_count(intl_calls, vmail_message) >= 2 AND regr_sxx(intl_calls, vmail_message) > 0 AND regr_syy(intl_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, vmail_message) / sqrt(regr_sxx(intl_calls, vmail_message) * regr_syy(intl_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'day_mins' AS col_b, regr_count(intl_calls, day_mins) AS n, CASE WHEN regr_count(intl_calls, day_mins) >= 2 AND regr_sxx(intl_calls, day_mins) > 0 AND regr_syy(intl_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_mins) / sqrt(regr_sxx(intl_calls, day_mins) * regr_syy(intl_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'day_calls' AS col_b, regr_count(intl_calls, day_calls) AS n, CASE WHEN regr_count(intl_calls, day_calls) >= 2 AND regr_sxx(intl_calls, day_calls) > 0 AND regr_syy(intl_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_calls) / sqrt(regr_sxx(intl_calls, day_calls) * regr_syy(intl_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'day_charge' AS col_b, regr_count(intl_calls, day_charge) AS n, CASE WHEN regr_count(intl_calls, day_charge) >= 2 AND regr_sxx(intl_calls, day_charge) > 0 AND regr_syy(intl_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, day_charge) / sqrt(regr_sxx(intl_calls, day_charge) * regr_syy(intl_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'eve_mins' AS col_b, regr_count(intl_calls, eve_mins) AS n, CASE WHEN regr_count(intl_calls, eve_mins) >= 2 AND regr_sxx(intl_calls, eve_mins) > 0 AND regr_syy(intl_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_mins) / sqrt(regr_sxx(intl_calls, eve_mins) * regr_syy(intl_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'eve_calls' AS col_b, regr_count(intl_calls, eve_calls) AS n, CASE WHEN regr_count(intl_calls, eve_calls) >= 2 AND regr_sxx(intl_calls, eve_calls) > 0 AND regr_syy(intl_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_calls) / sqrt(regr_sxx(intl_calls, eve_calls) * regr_syy(intl_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'eve_charge' AS col_b, regr_count(intl_calls, eve_charge) AS n, CASE WHEN regr_count(intl_calls, eve_charge) >= 2 AND regr_sxx(intl_calls, eve_charge) > 0 AND regr_syy(intl_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, eve_charge) / sqrt(regr_sxx(intl_calls, eve_charge) * regr_syy(intl_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'night_mins' AS col_b, regr_count(intl_calls, night_mins) AS n, CASE WHEN regr_count(intl_calls, night_mins) >= 2 AND regr_sxx(intl_calls, night_mins) > 0 AND regr_syy(intl_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_mins) / sqrt(regr_sxx(intl_calls, night_mins) * regr_syy(intl_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'night_calls' AS col_b, regr_count(intl_calls, night_calls) AS n, CASE WHEN regr_count(intl_calls, night_calls) >= 2 AND regr_sxx(intl_calls, night_calls) > 0 AND regr_syy(intl_calls, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_calls) / sqrt(regr_sxx(intl_calls, night_calls) * regr_syy(intl_calls, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'night_charge' AS col_b, regr_count(intl_calls, night_charge) AS n, CASE WHEN regr_count(intl_calls, night_charge) >= 2 AND regr_sxx(intl_calls, night_charge) > 0 AND regr_syy(intl_calls, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, night_charge) / sqrt(regr_sxx(intl_calls, night_charge) * regr_syy(intl_calls, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'intl_mins' AS col_b, regr_count(intl_calls, intl_mins) AS n, CASE WHEN regr_count(intl_calls, intl_mins) >= 2 AND regr_sxx(intl_calls, intl_mins) > 0 AND regr_syy(intl_calls, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_calls, intl_mins) / sqrt(regr_sxx(intl_calls, intl_mins) * regr_syy(intl_calls, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'intl_calls' AS col_b, regr_count(intl_calls, intl_calls) AS n, CASE WHEN regr_count(intl_calls, intl_calls) >= 2 AND regr_sxx(intl_calls, intl_calls) > 0 AND regr_syy(intl_calls, intl_calls) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, intl_calls) AS n, CASE WHEN regr_count(intl_charge, intl_calls) >= 2 AND regr_sxx(intl_charge, intl_calls) > 0 AND regr_syy(intl_charge, intl_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, intl_calls) / sqrt(regr_sxx(intl_charge, intl_calls) * regr_syy(intl_charge, intl_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_calls' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, intl_calls) AS n, CASE WHEN regr_count(custserv_calls, intl_calls) >= 2 AND regr_sxx(custserv_calls, intl_calls) > 0 AND regr_syy(custserv_calls, intl_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_calls) / sqrt(regr_sxx(custserv_calls, intl_calls) * regr_syy(custserv_calls, intl_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'account_length' AS col_b, regr_count(intl_charge, account_length) AS n, CASE WHEN regr_count(intl_charge, account_length) >= 2 AND regr_sxx(intl_charge, account_length) > 0 AND regr_syy(intl_charge, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, account_length) / sqrt(regr_sxx(intl_charge, account_length) * regr_syy(intl_charge, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'area_code' AS col_b, regr_count(intl_charge, area_code) AS n, CASE WHEN regr_count(intl_charge, area_code) >= 2 AND regr_sxx(intl_charge, area_code) > 0 AND regr_syy(intl_charge, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, area_code) / sqrt(regr_sxx(intl_charge, area_code) * regr_syy(intl_charge, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'vmail_message' AS col_b, regr_count(intl_charge, vmail_message) AS n, CASE WHEN regr_count(intl_charge, vmail_message) >= 2 AND regr_sxx(intl_charge, vmail_message) > 0 AND regr_syy(intl_charge, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, vmail_message) / sqrt(regr_sxx(intl_charge, vmail_message) * regr_syy(intl_charge, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'day_mins' AS col_b, regr_count(intl_charge, day_mins) AS n, CASE WHEN regr_count(intl_charge, day_mins) >= 2 AND regr_sxx(intl_charge, day_mins) > 0 AND regr_syy(intl_charge, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_mins) / sqrt(regr_sxx(intl_charge, day_mins) * regr_syy(intl_charge, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'day_calls' AS col_b, regr_count(intl_charge, day_calls) AS n, CASE WHEN regr_count(intl_charge, day_calls) >= 2 AND regr_sxx(intl_charge, day_calls) > 0 AND regr_syy(intl_charge, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_calls) / sqrt(regr_sxx(intl_charge, day_calls) * regr_syy(intl_charge, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'day_charge' AS col_b, regr_count(intl_charge, day_charge) AS n, CASE WHEN regr_count(intl_charge, day_charge) >= 2 AND regr_sxx(intl_charge, day_charge) > 0 AND regr_syy(intl_charge, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, day_charge) / sqrt(regr_sxx(intl_charge, day_charge) * regr_syy(intl_charge, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'eve_mins' AS col_b, regr_count(intl_charge, eve_mins) AS n, CASE WHEN regr_count(intl_charge, eve_mins) >= 2 AND regr_sxx(intl_charge, eve_mins) > 0 AND regr_syy(intl_charge, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_mins) / sqrt(regr_sxx(intl_charge, eve_mins) * regr_syy(intl_charge, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'eve_calls' AS col_b, regr_count(intl_charge, eve_calls) AS n, CASE WHEN regr_count(intl_charge, eve_calls) >= 2 AND regr_sxx(intl_charge, eve_calls) > 0 AND regr_syy(intl_charge, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_calls) / sqrt(regr_sxx(intl_charge, eve_calls) * regr_syy(intl_charge, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'eve_charge' AS col_b, regr_count(intl_charge, eve_charge) AS n, CASE WHEN regr_count(intl_charge, eve_charge) >= 2 AND regr_sxx(intl_charge, eve_charge) > 0 AND regr_syy(intl_charge, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, eve_charge) / sqrt(regr_sxx(intl_charge, eve_charge) * regr_syy(intl_charge, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'night_mins' AS col_b, regr_count(intl_charge, night_mins) AS n, CASE WHEN regr_count(intl_charge, night_mins) >= 2 AND regr_sxx(intl_charge, night_mins) > 0 AND regr_syy(intl_charge, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_mins) / sqrt(regr_sxx(intl_charge, night_mins) * regr_syy(intl_charge, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'night_calls' AS col_b, regr_count(intl_charge, night_calls) AS n, CASE WHEN regr_count(intl_charge, night_calls) >= 2 AND regr_sxx(intl_charge, night_calls) > 0 AND regr_syy(intl_charge, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_calls) / sqrt(regr_sxx(intl_charge, night_calls) * regr_syy(intl_charge, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'night_charge' AS col_b, regr_count(intl_charge, night_charge) AS n, CASE WHEN regr_count(intl_charge, night_charge) >= 2 AND regr_sxx(intl_charge, night_charge) > 0 AND regr_syy(intl_charge, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, night_charge) / sqrt(regr_sxx(intl_charge, night_charge) * regr_syy(intl_charge, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'intl_mins' AS col_b, regr_count(intl_charge, intl_mins) AS n, CASE WHEN regr_count(intl_charge, intl_mins) >= 2 AND regr_sxx(intl_charge, intl_mins) > 0 AND regr_syy(intl_charge, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, intl_mins) / sqrt(regr_sxx(intl_charge, intl_mins) * regr_syy(intl_charge, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'intl_calls' AS col_b, regr_count(intl_charge, intl_calls) AS n, CASE WHEN regr_count(intl_charge, intl_calls) >= 2 AND regr_sxx(intl_charge, intl_calls) > 0 AND regr_syy(intl_charge, intl_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intl_charge, intl_calls) / sqrt(regr_sxx(intl_charge, intl_calls) * regr_syy(intl_charge, intl_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'intl_charge' AS col_b, regr_count(intl_charge, intl_charge) AS n, CASE WHEN regr_count(intl_charge, intl_charge) >= 2 AND regr_sxx(intl_charge, intl_charge) > 0 AND regr_syy(intl_charge, intl_charge) > 0 THEN 1.0 END AS r FROM subscribers
UNION ALL SELECT 'intl_charge' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, intl_charge) AS n, CASE WHEN regr_count(custserv_calls, intl_charge) >= 2 AND regr_sxx(custserv_calls, intl_charge) > 0 AND regr_syy(custserv_calls, intl_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_charge) / sqrt(regr_sxx(custserv_calls, intl_charge) * regr_syy(custserv_calls, intl_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'account_length' AS col_b, regr_count(custserv_calls, account_length) AS n, CASE WHEN regr_count(custserv_calls, account_length) >= 2 AND regr_sxx(custserv_calls, account_length) > 0 AND regr_syy(custserv_calls, account_length) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, account_length) / sqrt(regr_sxx(custserv_calls, account_length) * regr_syy(custserv_calls, account_length)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'area_code' AS col_b, regr_count(custserv_calls, area_code) AS n, CASE WHEN regr_count(custserv_calls, area_code) >= 2 AND regr_sxx(custserv_calls, area_code) > 0 AND regr_syy(custserv_calls, area_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, area_code) / sqrt(regr_sxx(custserv_calls, area_code) * regr_syy(custserv_calls, area_code)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'vmail_message' AS col_b, regr_count(custserv_calls, vmail_message) AS n, CASE WHEN regr_count(custserv_calls, vmail_message) >= 2 AND regr_sxx(custserv_calls, vmail_message) > 0 AND regr_syy(custserv_calls, vmail_message) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, vmail_message) / sqrt(regr_sxx(custserv_calls, vmail_message) * regr_syy(custserv_calls, vmail_message)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'day_mins' AS col_b, regr_count(custserv_calls, day_mins) AS n, CASE WHEN regr_count(custserv_calls, day_mins) >= 2 AND regr_sxx(custserv_calls, day_mins) > 0 AND regr_syy(custserv_calls, day_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_mins) / sqrt(regr_sxx(custserv_calls, day_mins) * regr_syy(custserv_calls, day_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'day_calls' AS col_b, regr_count(custserv_calls, day_calls) AS n, CASE WHEN regr_count(custserv_calls, day_calls) >= 2 AND regr_sxx(custserv_calls, day_calls) > 0 AND regr_syy(custserv_calls, day_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_calls) / sqrt(regr_sxx(custserv_calls, day_calls) * regr_syy(custserv_calls, day_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'day_charge' AS col_b, regr_count(custserv_calls, day_charge) AS n, CASE WHEN regr_count(custserv_calls, day_charge) >= 2 AND regr_sxx(custserv_calls, day_charge) > 0 AND regr_syy(custserv_calls, day_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, day_charge) / sqrt(regr_sxx(custserv_calls, day_charge) * regr_syy(custserv_calls, day_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'eve_mins' AS col_b, regr_count(custserv_calls, eve_mins) AS n, CASE WHEN regr_count(custserv_calls, eve_mins) >= 2 AND regr_sxx(custserv_calls, eve_mins) > 0 AND regr_syy(custserv_calls, eve_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_mins) / sqrt(regr_sxx(custserv_calls, eve_mins) * regr_syy(custserv_calls, eve_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'eve_calls' AS col_b, regr_count(custserv_calls, eve_calls) AS n, CASE WHEN regr_count(custserv_calls, eve_calls) >= 2 AND regr_sxx(custserv_calls, eve_calls) > 0 AND regr_syy(custserv_calls, eve_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_calls) / sqrt(regr_sxx(custserv_calls, eve_calls) * regr_syy(custserv_calls, eve_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'eve_charge' AS col_b, regr_count(custserv_calls, eve_charge) AS n, CASE WHEN regr_count(custserv_calls, eve_charge) >= 2 AND regr_sxx(custserv_calls, eve_charge) > 0 AND regr_syy(custserv_calls, eve_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, eve_charge) / sqrt(regr_sxx(custserv_calls, eve_charge) * regr_syy(custserv_calls, eve_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'night_mins' AS col_b, regr_count(custserv_calls, night_mins) AS n, CASE WHEN regr_count(custserv_calls, night_mins) >= 2 AND regr_sxx(custserv_calls, night_mins) > 0 AND regr_syy(custserv_calls, night_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_mins) / sqrt(regr_sxx(custserv_calls, night_mins) * regr_syy(custserv_calls, night_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'night_calls' AS col_b, regr_count(custserv_calls, night_calls) AS n, CASE WHEN regr_count(custserv_calls, night_calls) >= 2 AND regr_sxx(custserv_calls, night_calls) > 0 AND regr_syy(custserv_calls, night_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_calls) / sqrt(regr_sxx(custserv_calls, night_calls) * regr_syy(custserv_calls, night_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'night_charge' AS col_b, regr_count(custserv_calls, night_charge) AS n, CASE WHEN regr_count(custserv_calls, night_charge) >= 2 AND regr_sxx(custserv_calls, night_charge) > 0 AND regr_syy(custserv_calls, night_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, night_charge) / sqrt(regr_sxx(custserv_calls, night_charge) * regr_syy(custserv_calls, night_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'intl_mins' AS col_b, regr_count(custserv_calls, intl_mins) AS n, CASE WHEN regr_count(custserv_calls, intl_mins) >= 2 AND regr_sxx(custserv_calls, intl_mins) > 0 AND regr_syy(custserv_calls, intl_mins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_mins) / sqrt(regr_sxx(custserv_calls, intl_mins) * regr_syy(custserv_calls, intl_mins)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'intl_calls' AS col_b, regr_count(custserv_calls, intl_calls) AS n, CASE WHEN regr_count(custserv_calls, intl_calls) >= 2 AND regr_sxx(custserv_calls, intl_calls) > 0 AND regr_syy(custserv_calls, intl_calls) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_calls) / sqrt(regr_sxx(custserv_calls, intl_calls) * regr_syy(custserv_calls, intl_calls)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'intl_charge' AS col_b, regr_count(custserv_calls, intl_charge) AS n, CASE WHEN regr_count(custserv_calls, intl_charge) >= 2 AND regr_sxx(custserv_calls, intl_charge) > 0 AND regr_syy(custserv_calls, intl_charge) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(custserv_calls, intl_charge) / sqrt(regr_sxx(custserv_calls, intl_charge) * regr_syy(custserv_calls, intl_charge)))) END AS r FROM subscribers
UNION ALL SELECT 'custserv_calls' AS col_a, 'custserv_calls' AS col_b, regr_count(custserv_calls, custserv_calls) AS n, CASE WHEN regr_count(custserv_calls, custserv_calls) >= 2 AND regr_sxx(custserv_calls, custserv_calls) > 0 AND regr_syy(custserv_calls, custserv_calls) > 0 THEN 1.0 END AS r FROM subscribers
