"""Column expressions built from Spark built-ins: money, text, dates, masks, encryption."""
