SELECT catalog_item_id, reason, reason IS NULL AS valid, garden_name FROM {{offer_checks}} o
