"""Jobs that process the archive of CSV files delivered by small shops, where headers vary from file to file."""
