-- builds on: ridership_series, group_totals
SELECT group_key, datetime, ridership_4h, load_rank::INTEGER AS load_rank, total_ridership
FROM ridership_series JOIN group_totals USING (group_key)
WHERE load_rank <= 6
