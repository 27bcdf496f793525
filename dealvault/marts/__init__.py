"""Data marts and reports for analysts: products, sales and overlap per deal."""
