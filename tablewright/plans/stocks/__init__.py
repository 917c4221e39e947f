"""Daily closing prices of stocks and of the market index."""
