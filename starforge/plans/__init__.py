"""End-to-end jobs built from the operators: music star, keyed tables, posts, arrivals."""
