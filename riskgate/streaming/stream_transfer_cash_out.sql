WITH rows AS ${judged_transactions}
SELECT transfer.seq AS transfer_seq, cash.seq AS cash_out_seq, user_id, transfer.amount AS transfer_amount,
       cash.amount AS cash_out_amount,
       (epoch_us(cash.event_time) - epoch_us(transfer.event_time)) / 1e6 AS gap_seconds
FROM rows transfer JOIN rows cash USING (user_id)
WHERE transfer.f7 AND cash.f5 AND gap_seconds BETWEEN 0 AND 3600
