-- uses: conditions
SELECT deal_name, seq, rule_column, rule_operator, rule_value, logical_operator, fault,
    bool_and(fault IS NULL) OVER (PARTITION BY deal_name) AS deal_sound
FROM conditions
