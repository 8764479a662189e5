-- Each tier's place in display order and its rank.
SELECT tier, place::BIGINT AS tier_position, worth::BIGINT AS tier_rank
FROM (VALUES ('RFM', 1, 7), ('RF', 2, 6), ('RM', 3, 6), ('FM', 4, 6), ('R', 5, 4), ('F', 6, 3),
             ('M', 7, 3), ('other', 8, 2), ('inactive', 9, 1)) t(tier, place, worth)
