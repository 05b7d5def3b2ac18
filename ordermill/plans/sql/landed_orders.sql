-- The orders that a load accepts.
FROM food_orders WHERE COLUMNS(*) IS NOT NULL
