-- The invoice totals that a load would store.
SELECT * FROM invoice_totals
