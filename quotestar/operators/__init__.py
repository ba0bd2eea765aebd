"""DataFrame -> DataFrame operators of the warehouse, grouped by the data they work on."""
