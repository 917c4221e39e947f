"""Jobs on restaurant bills and tips."""
