"""Read-only reports on customers, orders, products and sales, and their SQL views and functions."""
