"""The declarative star model, the freight-permit preset, and the star builder."""
