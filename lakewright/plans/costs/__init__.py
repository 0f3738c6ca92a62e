"""Operating costs: feeds, attribution rules, maps, reports and models."""
