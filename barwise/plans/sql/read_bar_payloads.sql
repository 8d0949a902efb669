WITH {current_bars}
SELECT response_id, symbol, fetched_at, status, idx AS "index", v, vw, o, c, h, l, t, n
FROM bar_elements
