-- Each family's newest active version.
SELECT model_name, model_id, version, num_features FROM models WHERE status = 'active'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC, model_id DESC) = 1
