WITH wide AS (
    SELECT * REPLACE (
        epoch(purchase_date_min) AS purchase_date_min, epoch(purchase_date_max) AS purchase_date_max
    )
    FROM {{card_date_profile}}
    JOIN {{card_category_context}} USING (period, card_id)
    JOIN {{card_spend_profile}} USING (period, card_id)
)
SELECT *
FROM (SELECT period, card_id, COLUMNS(* EXCLUDE (period, card_id))::DOUBLE FROM wide)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (period, card_id))))
