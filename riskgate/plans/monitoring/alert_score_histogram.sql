SELECT bin::INT AS bin_no, bin / 30 AS lower_edge, (bin + 1) / 30 AS upper_edge, count(age) AS alerts,
       count(*) FILTER (age <= 100) AS recent_alerts, bin = 21 AS holds_threshold
FROM range(30) bins(bin)
LEFT JOIN ${stored_alerts} ON fraud_score BETWEEN 0 AND 1 AND bin = least(floor(30 * fraud_score), 29)
GROUP BY bin
