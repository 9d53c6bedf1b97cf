"""Jobs that merge, validate and export rows staged by earlier loads."""
