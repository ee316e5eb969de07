-- The facts that a detail run appends: none, unless their restaurant exists.
SELECT * FROM new_facts WHERE restaurant_id IN (SELECT id FROM load_dim_restaurants)
