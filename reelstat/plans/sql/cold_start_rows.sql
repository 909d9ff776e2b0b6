-- uses split_features
-- Held-out rows moved back to training, with the reason.
SELECT 'outer' AS level, user_id, item_id, outer_reason AS reason FROM features WHERE outer_reason IS NOT NULL
UNION ALL
SELECT 'inner', user_id, item_id, inner_reason FROM features WHERE inner_reason IS NOT NULL
