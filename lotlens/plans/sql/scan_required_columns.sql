SELECT catalog_item_id, catalog_header_id, garden_id, grade_id, final_component_id, blocked, sold_indicator,
       withdrawn_indicator, lot_number, e_auction_lot_num, invoice_date, offer_date, sale_date, invoice_wt,
       offer_price, purchased_quantity, purchased_price, tea_sub_type, quality_variance, confirmedbiddate,
       num_of_purchased_bags, sold_price
FROM lot_details
