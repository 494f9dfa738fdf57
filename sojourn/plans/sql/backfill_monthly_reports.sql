-- with: changes = changes_by_closing_month, report
SELECT part AS report_month, lower(strftime(part, 'full_result_%B_%Y')) AS table_name, * EXCLUDE (part) FROM report
