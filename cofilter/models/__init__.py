"""Rating models: bias baselines, latent factor models and serving utilities."""
