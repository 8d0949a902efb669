WITH {current_bars}
SELECT symbol, date, t AS "timestamp", v AS volume, vw AS volume_weighted_avg_price, o AS opening_price,
       c AS close_price, h AS highest_price, l AS lowest_price, n AS number_of_trades, response_id, fetched_at
FROM cur
