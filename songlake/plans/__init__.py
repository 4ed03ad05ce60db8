"""Plans: the star-schema builders, the load stages and checks of what they write."""
