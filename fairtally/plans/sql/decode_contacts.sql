-- uses: decoded_text
SELECT a.id AS applicant_id, card.plain AS id_card, phone.plain AS mobile,
       (a.id_card IS NOT NULL AND card.plain IS NULL)::INT
       + (a.mobile IS NOT NULL AND phone.plain IS NULL)::INT AS n_undecodable
FROM applicants a
LEFT JOIN decoded_text card ON card.stored = a.id_card
LEFT JOIN decoded_text phone ON phone.stored = a.mobile
