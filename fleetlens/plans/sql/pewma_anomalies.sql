-- PEWMA rows strictly outside mean +/- 4 std.
WITH p AS ({{pewma_scores}})
SELECT machine_id, reading_time, value, mean, std, mean - 4 * std AS lower, mean + 4 * std AS upper
FROM p WHERE value < mean - 4 * std OR value > mean + 4 * std
