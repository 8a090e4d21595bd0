SELECT * FROM {{agent_matches}} m
