WITH training AS (SELECT card_id, feature, value FROM {{feature_table_v2}} WHERE card_set = 'train')
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
        THEN corr(a.value, b.value)
    END AS r
FROM training a
JOIN training b USING (card_id)
GROUP BY a.feature, b.feature
