"""A unified customer view across shop purchases, restaurant bills and credit records."""
