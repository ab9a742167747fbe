SELECT *, row_number() OVER (ORDER BY round(r, 6), feature_a, feature_b)::INT AS place
FROM {{feature_correlation_matrix}}
WHERE r > 0.85
