WITH {current_bars},
fetches AS (
  SELECT symbol, t, fetched_at, {'v': v, 'vw': vw, 'o': o, 'c': c, 'h': h, 'l': l, 'n': n} AS version
  FROM bar_elements WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, t, fetched_at ORDER BY response_id DESC, idx DESC) = 1
),
changes AS (
  SELECT * FROM fetches
  QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY symbol, t ORDER BY fetched_at)
)
SELECT symbol, DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS date, t AS "timestamp",
       version.v AS volume, version.vw AS volume_weighted_avg_price, version.o AS opening_price,
       version.c AS close_price, version.h AS highest_price, version.l AS lowest_price,
       version.n AS number_of_trades, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, t ORDER BY fetched_at) AS valid_to
FROM changes
