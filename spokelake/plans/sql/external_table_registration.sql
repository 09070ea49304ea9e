SELECT * FROM loaded_prior
