SELECT upper(name) AS name, family, slice, measure, n FROM {{entity_features}} f
