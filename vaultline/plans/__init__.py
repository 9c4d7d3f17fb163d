"""Plans: the rental model's declarations and the jobs built on them."""
