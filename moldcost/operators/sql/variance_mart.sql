-- The wide budget-variance mart.
SELECT * EXCLUDE (hours, defect_kg, std_hours, hours_with_std) FROM variance_mart_measures
