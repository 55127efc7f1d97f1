"""Post wrangling: clean an archive of rating posts, merge engagement counters and
image-classifier predictions into one master table, and report on it."""
