"""Reading tables and writing files, partitioned stores, databases and catalog tables."""
