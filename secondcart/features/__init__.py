"""Transform the marketplace source tables into one labelled row per first order."""
