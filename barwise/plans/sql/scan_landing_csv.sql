WITH {landing_rows}
SELECT date, "index", volume, volume_weighted_avg_price, opening_price, close_price, highest_price,
       lowest_price, "timestamp", number_of_trades, symbol, realtime_start, realtime_end, unemployment_rate
FROM landing
