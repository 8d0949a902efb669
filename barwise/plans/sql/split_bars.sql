WITH {landing_rows}
SELECT date, volume, volume_weighted_avg_price, opening_price, close_price, highest_price, lowest_price,
       "timestamp", number_of_trades, symbol
FROM landing
