-- Every identified invoice with its best percent, or 0.
SELECT * REPLACE (coalesce(best_percent, 0)::DECIMAL(5, 2) AS best_percent) FROM invoice_percents
