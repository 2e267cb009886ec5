"""Plans: whole jobs composed from sources, functions and operators."""
