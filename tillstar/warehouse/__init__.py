"""Clean order lines, then build and maintain the star schema's dimension and fact tables."""
