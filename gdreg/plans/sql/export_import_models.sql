-- What a saved-and-loaded registry holds.
SELECT model_id, num_features, coefficients, intercept, fit_intercept FROM models
