"""Whole jobs built from the operators: the star, the warehouse build, the weekly refresh."""
