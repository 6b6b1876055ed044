SELECT * FROM saved_models WHERE model_id = (SELECT max(model_id) FROM saved_models)
