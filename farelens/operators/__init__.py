"""DataFrame operators: trips, weather, reports, places, sampling, features,
models and quotes."""
