"""Named jobs. Each job reads stored tables below a base folder and returns a DataFrame."""
