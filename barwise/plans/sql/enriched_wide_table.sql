WITH {landing_rows}
SELECT date, "index", volume, volume_weighted_avg_price, opening_price, close_price, highest_price,
       lowest_price, "timestamp", number_of_trades, symbol,
       (close_price - lag(close_price) OVER w) / NULLIF(lag(close_price) OVER w, 0) AS daily_return,
       avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50,
       realtime_start, realtime_end, unemployment_rate
FROM landing
WINDOW w AS (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close_price ASC NULLS LAST, "index" ASC NULLS LAST,
             volume ASC NULLS LAST, volume_weighted_avg_price ASC NULLS LAST, opening_price ASC NULLS LAST,
             highest_price ASC NULLS LAST, lowest_price ASC NULLS LAST, "timestamp" ASC NULLS LAST,
             number_of_trades ASC NULLS LAST, realtime_start ASC NULLS LAST, realtime_end ASC NULLS LAST,
             unemployment_rate ASC NULLS LAST)
