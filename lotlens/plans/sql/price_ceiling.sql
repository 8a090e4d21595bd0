SELECT * FROM {{ceilings}} c
