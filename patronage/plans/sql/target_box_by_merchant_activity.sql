WITH members AS (
    SELECT *
    FROM (SELECT target, COLUMNS(* EXCLUDE (card_id, target))::VARCHAR FROM {{card_merchant_activity}})
    UNPIVOT (level FOR series IN (COLUMNS(* EXCLUDE (target))))
)
SELECT series AS attribute, * EXCLUDE (series) FROM {{boxes_of_members}}
