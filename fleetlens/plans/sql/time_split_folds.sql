-- Train, validation and test time ranges with 24-hour gaps over the feature table.
WITH f AS ({{failure_features}})
SELECT machine_id, label_time, failure,
  CASE WHEN label_time < TIMESTAMP '2022-08-01 00:00:00' THEN 'train'
       WHEN label_time >= TIMESTAMP '2022-08-02 00:00:00' AND label_time < TIMESTAMP '2022-10-01 00:00:00' THEN 'validation'
       ELSE 'test' END AS split
FROM f
WHERE label_time < TIMESTAMP '2022-08-01 00:00:00'
   OR (label_time >= TIMESTAMP '2022-08-02 00:00:00' AND label_time < TIMESTAMP '2022-10-01 00:00:00')
   OR label_time >= TIMESTAMP '2022-10-02 00:00:00'
