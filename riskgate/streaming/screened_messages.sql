-- The accepted messages with their rules, forest score and verdict.
WITH candidates AS MATERIALIZED (SELECT *, msg_offset AS seq FROM ${decoded_messages} WHERE status = 'ok')
SELECT *, first_rule IS NOT NULL OR forest_score > 0.7::DOUBLE AS is_fraud
FROM ${rule_flags} JOIN ${forest_answers} USING (seq)
