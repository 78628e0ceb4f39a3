"""The jobs' DataFrame plans: analysis cleaning and features, reports, star
schema, warehouse silver, normalised model and quality checks."""
