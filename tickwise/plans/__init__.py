"""Jobs and ready-made queries over a folder of landed tables."""
