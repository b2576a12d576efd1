-- The best discounts that a load would store.
SELECT * FROM best_discounts
