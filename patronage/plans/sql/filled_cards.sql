-- Cards whose missing month and codes take the most frequent training value.
WITH cards AS {{all_cards}}
SELECT * REPLACE (
    coalesce(c.activation, (
        SELECT activation FROM cards WHERE activation IS NOT NULL AND card_set = 'train'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS activation,
    coalesce(c.feature_1, (
        SELECT feature_1 FROM cards WHERE feature_1 IS NOT NULL AND card_set = 'train'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS feature_1,
    coalesce(c.feature_2, (
        SELECT feature_2 FROM cards WHERE feature_2 IS NOT NULL AND card_set = 'train'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS feature_2,
    coalesce(c.feature_3, (
        SELECT feature_3 FROM cards WHERE feature_3 IS NOT NULL AND card_set = 'train'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS feature_3
)
FROM cards c
