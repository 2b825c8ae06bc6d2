SELECT DISTINCT year, month FROM dim_date d
WHERE NOT EXISTS (SELECT 1 FROM detail f WHERE f.year = d.year AND f.month = d.month)
