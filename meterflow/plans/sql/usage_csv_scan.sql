-- Lines of the January 2025 usage export (file unattended_usage_2025-0.csv).
SELECT DISTINCT line_no, organization_id, organization_name, process_name, process_id, total_run_minutes,
       on_demand_run_minutes, '2025-01' AS usage_month
FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv'
