SELECT catalog_item_id, catalog_header_id, buying_center AS buying_center_code, buying_type_id, lot_number,
       invoice_number, garden_code, grade_code, material_code AS full_component_code, quality_variance, invoice_wt,
       CASE WHEN buying_type_id = 1 THEN sale_date ELSE offer_date END AS date
FROM offers
