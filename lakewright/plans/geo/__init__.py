"""Location-based audiences: network events, points of interest (POIs), segments and campaigns."""
