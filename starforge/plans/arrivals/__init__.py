"""The arrivals star: admission records as a fact table with demographic, climate
and code-lookup dimensions, plus the profiling and checks run on the raw inputs."""
