"""Product sales and market basket analysis. These jobs count every valid line of each order's first occurrence."""
