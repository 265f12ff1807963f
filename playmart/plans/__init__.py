"""DataFrame-to-DataFrame plans: star-schema builders, reports and analyses."""
