-- Distinct catalogue lots with their header's centre, type and channel.
SELECT l.*, h.buying_center_id, h.buying_type_id, h.buying_channel_id
FROM (SELECT DISTINCT * FROM lot_details) l
LEFT JOIN catalogue_headers h USING (catalog_header_id)
