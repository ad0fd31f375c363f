SELECT card_id, client_id, card_brand, card_type, expiry_date, has_chip, num_cards_issued, credit_limit,
       acct_open_date
FROM cards
