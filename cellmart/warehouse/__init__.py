"""Star schema built from landing tables: staging views, customer history, dimensions and facts."""
