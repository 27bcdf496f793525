-- uses: all_conditions
SELECT * FROM all_conditions WHERE rule_set = 'old'
