SELECT * FROM {{snapshot_long}} x
