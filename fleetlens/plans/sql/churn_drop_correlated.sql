-- Subscriber rows without the columns that are near-collinear with an earlier one: each charge
-- is minutes times a fixed rate, so the four charge columns go.
SELECT account_id, state, account_length, area_code, phone, intl_plan, vmail_plan, vmail_message,
       day_mins, day_calls, eve_mins, eve_calls, night_mins, night_calls, intl_mins, intl_calls,
       custserv_calls, churn
FROM subscribers
