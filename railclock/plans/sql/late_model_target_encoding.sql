-- uses: late_model_features
SELECT
    feature,
    level,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    coalesce(
        avg(late_15::INT) FILTER (split = 'train'),
        (SELECT avg(late_15::INT) FROM late_model_features WHERE split = 'train')
    ) AS encoded
FROM late_model_features
UNPIVOT (level FOR feature IN (dep_activity, origin_code, dest_code, dest_region))
GROUP BY feature, level
