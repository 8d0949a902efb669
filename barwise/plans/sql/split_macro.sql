WITH {landing_rows}
SELECT date, unemployment_rate FROM landing WHERE unemployment_rate IS NOT NULL
