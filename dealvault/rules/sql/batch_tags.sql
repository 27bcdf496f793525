-- uses: matches
SELECT content_id, deal_name FROM matches WHERE rule_set = 'old' AND by_batch
