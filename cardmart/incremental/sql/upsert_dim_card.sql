SELECT *, CASE WHEN card_id NOT IN (SELECT id FROM raw_cards) THEN 'inserted'
               WHEN card_id IN (SELECT card_id FROM (FROM current_cards EXCEPT FROM cards)) THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM current_cards
