WITH {current_bars},
{known_metrics}
SELECT * FROM known_metrics
