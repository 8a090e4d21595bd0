SELECT catalog_item_id, date, CAST(weekofyear(date) AS INTEGER) AS week_num,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(year(date) AS INTEGER) AS year
FROM (SELECT catalog_item_id,
             CASE WHEN buying_type_id = 1 THEN coalesce(confirmedbiddate, sale_date, offer_date)
                  ELSE CAST(CAST(coalesce(confirmedbiddate, sale_date, offer_date) AS DATE) AS TIMESTAMP) END AS date
      FROM {{lots}} l) x
