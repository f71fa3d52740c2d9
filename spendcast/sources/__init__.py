"""Reading source tables, typed loads, pasted sheets and table writes."""
