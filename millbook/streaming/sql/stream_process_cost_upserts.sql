-- The stream ends with the last posted record of each item and org in file order.
-- uses: posted_material_costs
SELECT * FROM posted_material_costs
