"""Jobs that wire the operators to input tables and output folders."""
