WITH {landing_rows},
whole AS (SELECT DISTINCT file_id, line_no FROM landing_split WHERE len(f) = 14)
SELECT l.date, l."index", l.volume, l.volume_weighted_avg_price, l.opening_price, l.close_price, l.highest_price,
       l.lowest_price, l."timestamp", l.number_of_trades, l.symbol, l.realtime_start, l.realtime_end,
       l.unemployment_rate, l.file_id, n.landed_at
FROM landing l JOIN whole USING (file_id, line_no) LEFT JOIN landing_files n ON n.file_id = l.file_id
WHERE l.symbol IS NOT NULL AND l.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.symbol, l.date
                           ORDER BY n.landed_at DESC NULLS LAST, l.file_id DESC, l.line_no DESC) = 1
