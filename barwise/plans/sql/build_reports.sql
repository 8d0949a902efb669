WITH {landing_rows},
{chart_reports}
