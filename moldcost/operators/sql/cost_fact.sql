-- The monthly cost fact (and the exploration view, which has the same columns).
SELECT target_month, factory_code, factory_name, product_code, product_name, customer_name,
       direct_material_cost, indirect_cost, total_cost, budget_cost, production_qty_kg
FROM cost_fact_measures
