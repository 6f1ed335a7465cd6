"""Table definitions, jobs and reports for the shop's users, products and orders."""
