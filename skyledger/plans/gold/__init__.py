"""Silver to Gold: the eight dimensions and six facts of the star schema."""
