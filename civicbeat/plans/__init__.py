"""The warehouse: extracts, cleaning, dimensions, facts, model and KPIs."""
