"""Daily volume reports on the final tables, and the views and charts derived from them."""
