SELECT DISTINCT * FROM lot_details
