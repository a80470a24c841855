SELECT seq, f1, f2, f3, f4, f5, f6, f7, f3_direct, matched_rules, first_rule, first_rule_direct
FROM ${judged_transactions}
