SELECT
    feature,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3,
    if(q3 - q1 < 2e-15, 1, q3 - q1) AS divisor
FROM {feature_values}
GROUP BY feature
