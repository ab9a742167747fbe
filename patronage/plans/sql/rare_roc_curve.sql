WITH cards AS (SELECT * FROM {{card_signals}} WHERE idle_seconds IS NOT NULL)
SELECT DISTINCT
    idle_seconds AS threshold,
    count(*) FILTER (rare) OVER (ORDER BY idle_seconds DESC) AS true_positives,
    count(*) FILTER (NOT rare) OVER (ORDER BY idle_seconds DESC) AS false_positives,
    true_positives / nullif(count(*) FILTER (rare) OVER (), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT rare) OVER (), 0) AS fpr
FROM cards
