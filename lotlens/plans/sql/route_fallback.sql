SELECT catalog_item_id, listed_segment, used_segment, model_version FROM {{routed}} r
