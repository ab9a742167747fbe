WITH scores AS (
    SELECT *
    FROM (SELECT rare, COLUMNS(* EXCLUDE (card_id, rare))::DOUBLE FROM {{card_signals}})
    UNPIVOT INCLUDE NULLS (score FOR signal IN (COLUMNS(* EXCLUDE (rare))))
)
SELECT
    signal,
    count(score) FILTER (rare) AS positives,
    count(score) FILTER (NOT rare) AS negatives,
    (
        SELECT avg((sign(p.score - n.score) + 1) / 2)
        FROM scores p JOIN scores n USING (signal)
        WHERE p.signal = s.signal AND p.rare AND NOT n.rare
    ) AS auc
FROM scores s
GROUP BY signal
