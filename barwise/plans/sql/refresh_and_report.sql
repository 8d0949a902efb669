WITH {current_bars},
{integrated_rows},
{chart_reports}
